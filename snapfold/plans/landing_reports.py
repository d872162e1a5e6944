"""Reports over the landed responses themselves, before any load job runs.

They scan the landed pages and object lines with declared schemas and answer
questions about what arrived: flattened rows, structural and type problems,
repeated and stale copies, and how the snapshots change from day to day.
Load checks are ignored unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from snapfold.functions.compare import differs, differs_null_safe
from snapfold.functions.keys import first_element, is_key_text, read_key
from snapfold.functions.props import has_property, property_value
from snapfold.functions.rules import stored_real
from snapfold.functions.time import day_number, utc_day
from snapfold.operators import checks
from snapfold.operators.flatten import flatten
from snapfold.operators.scd import latest_per_key
from snapfold.plans.context import FIRST_SNAPSHOT_DAY
from snapfold.sources.landed import distinct_lines, read_objects, read_pages
from snapfold.specs import CONTACTS, DEALS, ENTITIES, PRODUCT_TRACKED, PRODUCTS, STAR_ENTITIES, Entity

ARRIVAL = ["page_no", "pos"]


def _lines(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {e.name: read_objects(spark, root, e) for e in STAR_ENTITIES}


def _flattened(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    return distinct_lines(flatten(read_objects(spark, root, entity), entity))


def flatten_contacts(spark: SparkSession, root: str) -> DataFrame:
    return _flattened(spark, root, ENTITIES["contacts"])


def flatten_companies(spark: SparkSession, root: str) -> DataFrame:
    return _flattened(spark, root, ENTITIES["companies"])


def flatten_deals(spark: SparkSession, root: str) -> DataFrame:
    return _flattened(spark, root, ENTITIES["deals"])


def flatten_products(spark: SparkSession, root: str) -> DataFrame:
    return _flattened(spark, root, ENTITIES["products"])


def flatten_line_items(spark: SparkSession, root: str) -> DataFrame:
    return _flattened(spark, root, ENTITIES["line_items"])


def landed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed line of the five entities with its page's status."""
    objects = None
    for e in STAR_ENTITIES:
        part = distinct_lines(
            read_objects(spark, root, e).select(
                F.lit(e.name).alias("entity"),
                "record_id",
                "page_id",
                "load_no",
                "page_no",
                "pos",
                "id",
                F.size("properties").alias("property_count"),
            )
        )
        objects = part if objects is None else objects.unionByName(part)
    pages = read_pages(spark, root).select(F.col("page_id").alias("_page_id"), "status_code")
    return objects.join(pages, objects["page_id"] == pages["_page_id"], "left").select(
        "entity", "record_id", "page_id", "load_no", "page_no", "pos", "id", "status_code", "property_count"
    )


def product_page_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed products with only name, description and price, and presence flags."""
    props = F.col("properties")
    lines = read_objects(spark, root, PRODUCTS).select(
        "record_id",
        "load_no",
        "page_no",
        "pos",
        "id",
        *[property_value(props, p).alias(p) for p in PRODUCT_TRACKED],
        *[has_property(props, p).alias(f"has_{p}") for p in PRODUCT_TRACKED],
    )
    return distinct_lines(lines)


def bad_status_pages(spark: SparkSession, root: str) -> DataFrame:
    return checks.bad_status_pages(read_pages(spark, root))


def missing_required_paths(spark: SparkSession, root: str) -> DataFrame:
    return checks.missing_required_paths(read_pages(spark, root), _lines(spark, root))


def type_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.type_violations(_lines(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return checks.orphan_references(_lines(spark, root))


def repeated_product_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.repeated_keys(read_objects(spark, root, PRODUCTS), PRODUCTS, PRODUCT_TRACKED)


def _object_pages(spark: SparkSession, root: str) -> DataFrame:
    """(entity, page_id) of every page that carries at least one line."""
    out = None
    for e in STAR_ENTITIES:
        part = read_objects(spark, root, e).select(F.lit(e.name).alias("entity"), "page_id").distinct()
        out = part if out is None else out.unionByName(part)
    return out


def pages_without_objects(spark: SparkSession, root: str) -> DataFrame:
    """Status-200 responses that delivered no object."""
    pages = read_pages(spark, root).filter(F.col("status_code") == checks.OK_STATUS)
    return pages.join(_object_pages(spark, root), ["entity", "page_id"], "left_anti").select(
        "page_id", "entity", "load_no", "page_no", "has_results"
    )


def load_structure_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per load: may the star load proceed to its table checks?"""
    pages = read_pages(spark, root)
    lines = _lines(spark, root)
    page_counts = pages.groupBy("load_no").agg(F.count("*").alias("pages"))
    line_ids = None
    for name, df in lines.items():
        part = df.select(F.lit(name).alias("entity"), "load_no", "record_id")
        line_ids = part if line_ids is None else line_ids.unionByName(part)
    line_counts = line_ids.distinct().groupBy("load_no").agg(F.count("*").alias("lines"))
    status = checks.bad_status_pages(pages).select("load_no").distinct().withColumn("_status", F.lit(True))
    path = checks.missing_required_paths(pages, lines).select("load_no").distinct().withColumn("_path", F.lit(True))
    out = page_counts.join(line_counts, "load_no", "left").join(status, "load_no", "left").join(path, "load_no", "left")
    bad_status = F.coalesce(F.col("_status"), F.lit(False))
    bad_path = F.coalesce(F.col("_path"), F.lit(False))
    return out.select(
        "load_no",
        "pages",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        (~bad_status & ~bad_path).alias("accepted"),
        F.when(bad_status, F.lit("status")).when(bad_path, F.lit("path")).alias("first_problem"),
    )


def _keyed(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """Landed lines of an entity with a well-formed id, the id read as ``key``."""
    return read_objects(spark, root, entity).filter(is_key_text(F.col("id"))).withColumn("key", read_key(F.col("id")))


def _per_load_rows(spark: SparkSession, root: str, entity: Entity, columns: dict[str, Column]) -> DataFrame:
    """Per (load, key), the named values of the key's last line by (page_no, pos)."""
    df = _keyed(spark, root, entity).select("load_no", "key", *ARRIVAL, *[c.alias(n) for n, c in columns.items()])
    return latest_per_key(df, ["load_no", "key"], ARRIVAL, list(columns))


def _signature(entity: Entity) -> dict[str, Column]:
    """What makes two lines of one key 'the same': the set of properties and the lists."""
    sig = {"props": F.array_sort(F.array_distinct(F.col("properties")))}
    for c in entity.list_columns:
        sig[c] = F.col(c)
    return sig


def _load_numbers(spark: SparkSession, root: str) -> list[int]:
    """Landed load numbers, ascending (one value per daily load)."""
    return sorted(r["load_no"] for r in read_pages(spark, root).select("load_no").distinct().collect())


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys added, removed, changed and unchanged between consecutive loads."""
    numbers = _load_numbers(spark, root)
    loads = spark.createDataFrame([(n,) for n in numbers[1:]], "load_no int")
    frames = None
    for e in STAR_ENTITIES:
        sig_cols = _signature(e)
        rows = _per_load_rows(spark, root, e, sig_cols).withColumn("sig", F.struct(*sig_cols))
        w = Window.partitionBy("key").orderBy("load_no")
        rows = rows.select(
            "load_no",
            F.lag("load_no").over(w).alias("prev_load"),
            F.lag("sig").over(w).alias("prev_sig"),
            F.lead("load_no").over(w).alias("next_load"),
            "sig",
        )
        in_both = F.col("prev_load") == F.col("load_no") - 1
        arrived = rows.groupBy("load_no").agg(
            F.count_if(~F.coalesce(in_both, F.lit(False))).alias("added"),
            F.count_if(in_both & ~F.col("sig").eqNullSafe(F.col("prev_sig"))).alias("changed"),
            F.count_if(in_both & F.col("sig").eqNullSafe(F.col("prev_sig"))).alias("unchanged"),
        )
        gone = (
            rows.filter(F.col("next_load").isNull() | (F.col("next_load") != F.col("load_no") + 1))
            .groupBy((F.col("load_no") + 1).alias("load_no"))
            .agg(F.count("*").alias("removed"))
        )
        part = (
            loads.join(arrived, "load_no", "left")
            .join(gone, "load_no", "left")
            .select(
                F.lit(e.name).alias("entity"),
                "load_no",
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed", "unchanged")],
            )
        )
        frames = part if frames is None else frames.unionByName(part)
    return frames


def vanished_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose last snapshot is before their entity's newest load."""
    frames = None
    for e in STAR_ENTITIES:
        per_key = _keyed(spark, root, e).groupBy("key").agg(
            F.min("load_no").alias("first_load"), F.max("load_no").alias("last_load")
        )
        newest = read_objects(spark, root, e).agg(F.max("load_no")).first()[0]
        part = per_key.filter(F.col("last_load") < F.lit(newest)).select(
            F.lit(e.name).alias("entity"), F.col("key").alias("object_key"), "first_load", "last_load"
        )
        frames = part if frames is None else frames.unionByName(part)
    return frames


def late_pages(spark: SparkSession, root: str) -> DataFrame:
    """Responses that landed after a page of a later load had landed.

    A page is overtaken by load L when L is higher and L's earliest page
    landed before it.  The earliest landing time per load is one row per
    load, so it is collected and compared as a short literal list.
    """
    pages = read_pages(spark, root)
    firsts = pages.groupBy("load_no").agg(F.min("fetched_at").alias("t")).collect()
    if not firsts:
        return pages.select("page_id", "entity", "load_no", "fetched_at", F.lit(None).cast("int").alias("overtaken_by"))
    table = F.array(*[F.struct(F.lit(r["load_no"]).alias("l"), F.lit(r["t"]).cast(T.TimestampType()).alias("t")) for r in firsts])
    later = F.filter(table, lambda x: (x["l"] > F.col("load_no")) & (x["t"] < F.col("fetched_at")))
    return (
        pages.select("page_id", "entity", "load_no", "fetched_at", F.array_max(F.transform(later, lambda x: x["l"])).alias("overtaken_by"))
        .filter(F.col("overtaken_by").isNotNull())
    )


def load_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and load: pages by kind, distinct lines, keys and repeats."""
    pages = read_pages(spark, root)
    carried = _object_pages(spark, root).withColumn("_carried", F.lit(True))
    page_stats = (
        pages.join(carried, ["entity", "page_id"], "left")
        .groupBy("entity", "load_no")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(~F.col("status_code").eqNullSafe(checks.OK_STATUS) | ~F.col("has_results")).alias("bad_pages"),
            F.count_if(
                F.col("status_code").eqNullSafe(checks.OK_STATUS) & F.col("has_results") & F.col("_carried").isNull()
            ).alias("empty_pages"),
        )
    )
    line_stats = None
    for e in STAR_ENTITIES:
        lines = read_objects(spark, root, e)
        per_record = lines.groupBy("load_no", "record_id").agg(F.count("*").alias("copies"), F.first("id").alias("id"))
        per_load = per_record.groupBy("load_no").agg(
            F.count("*").alias("lines"), F.count_if(F.col("copies") > 1).alias("repeated_lines")
        )
        per_key = (
            per_record.filter(is_key_text(F.col("id")))
            .groupBy("load_no", read_key(F.col("id")).alias("key"))
            .agg(F.count("*").alias("n"))
            .groupBy("load_no")
            .agg(F.count("*").alias("keys"), F.count_if(F.col("n") > 1).alias("repeated_keys"))
        )
        part = per_load.join(per_key, "load_no", "left").withColumn("entity", F.lit(e.name))
        line_stats = part if line_stats is None else line_stats.unionByName(part)
    out = page_stats.join(line_stats, ["entity", "load_no"], "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "entity", "load_no", zero("pages"), zero("bad_pages"), zero("empty_pages"), zero("lines"),
        zero("keys"), zero("repeated_keys"), zero("repeated_lines"),
    )


def entity_freshness(spark: SparkSession, root: str, first_day=FIRST_SNAPSHOT_DAY) -> DataFrame:
    """Per entity: newest good load, when its pages landed, newest source change seen."""
    pages = read_pages(spark, root)
    last = pages.filter(F.col("status_code") == checks.OK_STATUS).groupBy("entity").agg(F.max("load_no").alias("last_load"))
    arrival = (
        pages.join(last.withColumnRenamed("last_load", "load_no"), ["entity", "load_no"])
        .groupBy("entity")
        .agg(F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    )
    snapshot_day = F.lit(day_number(first_day)) + F.col("load_no") - 1
    late = pages.groupBy("entity").agg(F.count_if(utc_day(F.col("fetched_at")) > snapshot_day).alias("pages_late"))
    updated = None
    for e in STAR_ENTITIES:
        part = read_objects(spark, root, e).agg(F.max("updated_at").alias("max_updated_at")).withColumn("entity", F.lit(e.name))
        updated = part if updated is None else updated.unionByName(part)
    entities = pages.select("entity").distinct()
    return (
        entities.join(last, "entity", "left")
        .join(arrival, "entity", "left")
        .join(updated, "entity", "left")
        .join(late, "entity", "left")
        .select("entity", "last_load", "first_fetched_at", "last_fetched_at", "max_updated_at", "pages_late")
    )


def deal_contact_changes(spark: SparkSession, root: str) -> DataFrame:
    """Deals whose first contact was re-pointed since the previous load that sent them."""
    rows = _per_load_rows(spark, root, DEALS, {"contact": read_key(first_element(F.col("contact_ids")))})
    w = Window.partitionBy("key").orderBy("load_no")
    return (
        rows.select("key", "load_no", F.lag("contact").over(w).alias("old"), F.lag("load_no").over(w).alias("prev"), "contact")
        .filter(F.col("prev").isNotNull() & ~F.col("old").eqNullSafe(F.col("contact")))
        .select(F.col("key").alias("deal_id"), "load_no", F.col("old").alias("old_contact_id"), F.col("contact").alias("new_contact_id"))
    )


def _product_rows(spark: SparkSession, root: str) -> DataFrame:
    props = F.col("properties")
    values = {
        "name": property_value(props, "name"),
        "description": property_value(props, "description"),
        "price": stored_real(property_value(props, "price")),
    }
    return _per_load_rows(spark, root, PRODUCTS, values)


def product_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per product: loads that sent it, and how many of them changed it."""
    w = Window.partitionBy("key").orderBy("load_no")
    rows = _product_rows(spark, root)
    prev = {c: F.lag(c).over(w) for c in PRODUCT_TRACKED}
    flagged = rows.select(
        "key",
        F.lag("load_no").over(w).isNotNull().alias("has_prev"),
        differs_null_safe(lambda c: F.col(c), lambda c: prev[c], PRODUCT_TRACKED).alias("changed"),
    )
    return flagged.groupBy(F.col("key").alias("product_id")).agg(
        F.count("*").alias("loads_sent"), F.count_if(F.col("has_prev") & F.col("changed")).alias("changes")
    )


def product_change_flags(spark: SparkSession, root: str) -> DataFrame:
    """For keys sent in consecutive loads, whether the load-time comparison sees a change."""
    w = Window.partitionBy("key").orderBy("load_no")
    rows = _product_rows(spark, root)
    prev = {c: F.lag(c).over(w) for c in PRODUCT_TRACKED}
    return (
        rows.select(
            "key",
            "load_no",
            F.lag("load_no").over(w).alias("prev_load"),
            differs(lambda c: F.col(c), lambda c: prev[c], PRODUCT_TRACKED).alias("changed"),
        )
        .filter(F.col("prev_load") == F.col("load_no") - 1)
        .select(F.col("key").alias("product_id"), "load_no", "changed")
    )


def last_wins_per_load(spark: SparkSession, root: str) -> DataFrame:
    """Per load and contact key, the line that arrived last, taken whole."""
    props = F.col("properties")
    values = {"record_id": F.col("record_id")}
    values.update({p: property_value(props, p) for p in CONTACTS.required_properties})
    rows = _per_load_rows(spark, root, CONTACTS, values)
    return rows.select("load_no", F.col("key").alias("contact_id"), "record_id", "firstname", "lastname", "email")


def stale_last_copies(spark: SparkSession, root: str) -> DataFrame:
    """Repeated objects of one load whose last copy is older than another copy."""
    frames = None
    for e in STAR_ENTITIES:
        lines = distinct_lines(_keyed(spark, root, e).select("record_id", "load_no", "key", "page_no", "pos", "updated_at"))
        part = (
            lines.groupBy("load_no", "key")
            .agg(
                F.count("*").alias("copies"),
                F.max_by("updated_at", F.struct(*ARRIVAL)).alias("last_updated_at"),
                F.max("updated_at").alias("max_updated_at"),
            )
            .filter((F.col("copies") >= 2) & (F.col("last_updated_at") < F.col("max_updated_at")))
            .select(F.lit(e.name).alias("entity"), "load_no", F.col("key").alias("object_key"), "copies", "last_updated_at", "max_updated_at")
        )
        frames = part if frames is None else frames.unionByName(part)
    return frames


def id_text_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys sent under more than one id spelling."""
    frames = None
    for e in STAR_ENTITIES:
        spellings = _keyed(spark, root, e).select("key", "id").distinct()
        part = (
            spellings.groupBy("key")
            .agg(F.array_sort(F.collect_list("id")).alias("id_texts"))
            .filter(F.size("id_texts") >= 2)
            .select(F.lit(e.name).alias("entity"), F.col("key").alias("object_key"), "id_texts")
        )
        frames = part if frames is None else frames.unionByName(part)
    return frames


def deal_association_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Every contact and company of each deal's last line, in list order."""
    df = _keyed(spark, root, DEALS).select("key", "load_no", *ARRIVAL, "contact_ids", "company_ids")
    last = latest_per_key(df, ["key"], ["load_no", *ARRIVAL], ["contact_ids", "company_ids"])
    frames = None
    for kind, col in (("contact", "contact_ids"), ("company", "company_ids")):
        part = (
            last.select("key", F.posexplode(col).alias("position", "elem"))
            .filter(is_key_text(F.col("elem")))
            .select(F.col("key").alias("deal_id"), F.lit(kind).alias("kind"), F.col("position").cast("int"), read_key(F.col("elem")).alias("associated_key"))
        )
        frames = part if frames is None else frames.unionByName(part)
    return frames


# Reference SQL (DuckDB, over the landed tables registered as views of the
# same names) stating what some of the reports above return.

_KEY = "CASE WHEN regexp_full_match({c}, '[0-9]{{1,38}}') THEN CAST({c} AS DECIMAL(38,0)) END"
_PROP = "list_filter(properties, lambda p: p.name = '{n}')[-1].value"


def _key_sql(c: str) -> str:
    return _KEY.format(c=c)


def _prop_sql(n: str) -> str:
    return _PROP.format(n=n)


FLATTEN_CONTACTS_SQL = f"""
SELECT DISTINCT record_id, load_no, page_no, pos, {_key_sql('id')} AS contact_id,
       {_prop_sql('firstname')} AS firstname, {_prop_sql('lastname')} AS lastname, {_prop_sql('email')} AS email
FROM contact_objects
"""

FLATTEN_COMPANIES_SQL = f"""
SELECT DISTINCT record_id, load_no, page_no, pos, {_key_sql('id')} AS company_id, {_prop_sql('name')} AS name
FROM company_objects
"""

FLATTEN_DEALS_SQL = f"""
SELECT DISTINCT record_id, load_no, page_no, pos, {_key_sql('id')} AS deal_id,
       {_key_sql('contact_ids[1]')} AS contact_id, {_key_sql('company_ids[1]')} AS company_id
FROM deal_objects
"""

FLATTEN_PRODUCTS_SQL = f"""
SELECT DISTINCT record_id, load_no, page_no, pos, {_key_sql('id')} AS product_id,
       {_prop_sql('name')} AS name, {_prop_sql('description')} AS description, {_prop_sql('price')} AS price
FROM product_objects
"""

FLATTEN_LINE_ITEMS_SQL = f"""
SELECT DISTINCT record_id, load_no, page_no, pos, {_key_sql('id')} AS line_item_id,
       {_key_sql('deal_ids[1]')} AS deal_id, {_key_sql(_prop_sql('hs_product_id'))} AS product_id,
       {_prop_sql('quantity')} AS quantity
FROM line_item_objects
"""

BAD_STATUS_PAGES_SQL = """
SELECT page_id, entity, load_no, page_no, status_code
FROM crm_pages
WHERE status_code IS DISTINCT FROM 200
"""

_OBJECT_PAGES_SQL = """
SELECT 'contacts' AS entity, page_id FROM contact_objects
UNION SELECT 'companies', page_id FROM company_objects
UNION SELECT 'deals', page_id FROM deal_objects
UNION SELECT 'products', page_id FROM product_objects
UNION SELECT 'line_items', page_id FROM line_item_objects
"""

PAGES_WITHOUT_OBJECTS_SQL = f"""
SELECT p.page_id, p.entity, p.load_no, p.page_no, p.has_results
FROM crm_pages p
WHERE p.status_code = 200
  AND NOT EXISTS (SELECT 1 FROM ({_OBJECT_PAGES_SQL}) o WHERE o.entity = p.entity AND o.page_id = p.page_id)
"""

REPEATED_PRODUCT_KEYS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT record_id, load_no, {_key_sql('id')} AS product_id,
         {_prop_sql('name')} AS name, {_prop_sql('description')} AS description, {_prop_sql('price')} AS price
  FROM product_objects
)
SELECT load_no, product_id, count(*) AS lines,
       count(DISTINCT {{'n': name, 'd': description, 'p': price}}) AS distinct_values
FROM lines
WHERE product_id IS NOT NULL
GROUP BY load_no, product_id
HAVING count(*) >= 2
"""

LAST_WINS_PER_LOAD_SQL = f"""
SELECT load_no, {_key_sql('id')} AS contact_id, record_id,
       {_prop_sql('firstname')} AS firstname, {_prop_sql('lastname')} AS lastname, {_prop_sql('email')} AS email
FROM contact_objects
WHERE regexp_full_match(id, '[0-9]{{1,38}}')
QUALIFY row_number() OVER (PARTITION BY load_no, {_key_sql('id')} ORDER BY page_no DESC, pos DESC) = 1
"""

_KEYED_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{e.name}' AS entity, id, {_key_sql('id')} AS object_key, load_no FROM {e.objects_table}"
    for e in STAR_ENTITIES
)

ID_TEXT_COLLISIONS_SQL = f"""
SELECT entity, object_key, list(DISTINCT id ORDER BY id) AS id_texts
FROM ({_KEYED_LINES_SQL})
WHERE object_key IS NOT NULL
GROUP BY entity, object_key
HAVING count(DISTINCT id) >= 2
"""

VANISHED_KEYS_SQL = f"""
WITH lines AS ({_KEYED_LINES_SQL}),
     newest AS (SELECT entity, max(load_no) AS m FROM lines GROUP BY entity)
SELECT l.entity, l.object_key, min(l.load_no) AS first_load, max(l.load_no) AS last_load
FROM lines l JOIN newest n ON n.entity = l.entity
WHERE l.object_key IS NOT NULL
GROUP BY l.entity, l.object_key, n.m
HAVING max(l.load_no) < n.m
"""

LATE_PAGES_SQL = """
SELECT p.page_id, p.entity, p.load_no, p.fetched_at, max(q.load_no) AS overtaken_by
FROM crm_pages p JOIN crm_pages q ON q.load_no > p.load_no AND q.fetched_at < p.fetched_at
GROUP BY p.page_id, p.entity, p.load_no, p.fetched_at
"""

PRODUCT_PAGE_SCAN_SQL = f"""
SELECT DISTINCT record_id, load_no, page_no, pos, id,
       {_prop_sql('name')} AS name, {_prop_sql('description')} AS description, {_prop_sql('price')} AS price,
       list_contains(list_transform(properties, lambda p: p.name), 'name') AS has_name,
       list_contains(list_transform(properties, lambda p: p.name), 'description') AS has_description,
       list_contains(list_transform(properties, lambda p: p.name), 'price') AS has_price
FROM product_objects
"""

ORACLE_SQL = {
    "flatten_contacts": FLATTEN_CONTACTS_SQL,
    "flatten_companies": FLATTEN_COMPANIES_SQL,
    "flatten_deals": FLATTEN_DEALS_SQL,
    "flatten_products": FLATTEN_PRODUCTS_SQL,
    "flatten_line_items": FLATTEN_LINE_ITEMS_SQL,
    "bad_status_pages": BAD_STATUS_PAGES_SQL,
    "pages_without_objects": PAGES_WITHOUT_OBJECTS_SQL,
    "repeated_product_keys": REPEATED_PRODUCT_KEYS_SQL,
    "last_wins_per_load": LAST_WINS_PER_LOAD_SQL,
    "id_text_collisions": ID_TEXT_COLLISIONS_SQL,
    "vanished_keys": VANISHED_KEYS_SQL,
    "late_pages": LATE_PAGES_SQL,
    "product_page_scan": PRODUCT_PAGE_SCAN_SQL,
}
