"""Totals of documents and tokens by source, language and tokenizer version, kept up by batches of changes.

A change has the document before and after it: an insert only the latter, a
deletion only the former, a revision both.  What it takes away counts with a
minus sign, so a batch adds a few signed sums to the totals and the documents
themselves are never read again.  Each batch is written aside and committed
under its number in one step; a batch that arrives again changes nothing, and
batches may arrive in any order.

Tokens are counted once for each text: what ``count_documents`` found can be kept
and handed over in place of the text when the document changes or goes.

Defined results: a NULL text has no tokens but counts as a document; NULL
sources and languages are groups of their own; groups that sum to nothing are
left out; repeated changes count each.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from snapfold.llm import bpe
from snapfold.sources.warehouse import Warehouse

GROUP = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, docs long, tokens long"


def count_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with the number of tokens, ``n_tokens``, in place of column ``text``."""
    counted, n = bpe.count_tokens(docs, vocabulary, text)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_tokens")]
    return counted.select(*others, F.col(n)["n_tokens"].alias("n_tokens"))


def signed_counts(changes: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """Sums of what ``changes`` add and take away.

    Its structs ``before`` and ``after`` hold source, lang and either n_tokens or text.
    """
    size = "n_tokens" if "n_tokens" in changes.schema["after"].dataType.names else "text"
    sides = F.array(
        *(F.struct(F.lit(sign).alias("sign"), F.col(side).isNotNull().alias("there"), *(F.col(side)[c].alias(c) for c in ("source", "lang", size)))
          for sign, side in ((-1, "before"), (1, "after")))
    )
    rows = changes.select(F.inline(F.filter(sides, lambda s: s["there"]))).drop("there")
    counted = rows if size == "n_tokens" else count_documents(rows, vocabulary)
    return counted.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.sum("sign").cast("long").alias("docs"), F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("tokens")
    )


class TokenTotals:
    """The totals stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.batches = Warehouse(spark, root, "token_totals")

    def apply(self, batch: int, changes: DataFrame, vocabulary: str, tokenizer: str) -> bool:
        """Add a batch of changes; returns whether it was new."""
        self.batches.refresh()
        if batch in self.batches.records():
            return False
        written = self.batches.write(signed_counts(changes, vocabulary, tokenizer), "signed_counts", batch)
        self.batches.commit(batch, [], {"signed_counts": written})
        return True

    def totals(self) -> DataFrame:
        paths = list(self.batches.versions("signed_counts").values())
        rows = self.spark.read.schema(SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMA)
        return rows.groupBy(GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs != 0 OR tokens != 0")
