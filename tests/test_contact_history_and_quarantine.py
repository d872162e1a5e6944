"""Contact history and the quarantining star load against the row-at-a-time model."""

import model
from tables import data_dir
from snapfold.plans import accounts, quarantine
from test_folds import model_rows, rows_of


def test_contact_history(spark):
    root = data_dir("sf0.001")
    cols = ["contact_id", "firstname", "lastname", "email", "start_date", "end_date"]
    expected = model.contact_history(model.Landing(root))
    assert rows_of(accounts.scd2_contact_history(spark, root), cols) == model_rows(expected, cols)


def test_quarantine(spark):
    root = data_dir("sf0.001")
    cols = ["entity", "load_no", "record_id", "reason"]
    expected = model.quarantine_fold(model.Landing(root))
    assert rows_of(quarantine.star_load_quarantine(spark, root), cols) == model_rows(expected, cols)
