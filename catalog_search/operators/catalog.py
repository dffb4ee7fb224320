"""Crawling a catalog's listings and table descriptions into text items.

Inputs are the catalog's own listings (``catalog_namespaces``,
``catalog_tables``) and the raw rows of each table's extended description
(``describe_rows``: ``table_id, row_no, col_name, data_type, comment``, with
``row_no`` the 1-based position of the row).  A description starts with one
row per column (the *schema rows*) and continues with sections, each opened by
a blank row or a header whose name starts with '#'.

All per-table facts are computed with one aggregation over the description
rows (partial aggregation keeps a very wide table from landing in one task)
and small joins; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_search.functions.text import blank_to_empty, is_section_break
from catalog_search.sources.tables import materialize

DETAIL_HEADER = "# Detailed Table Information"
METADATA_HEADER = "# Metadata Columns"
COMMENT_KEY = "Comment"
CRAWLER_SOURCES = ("describe", "describe_extended")

ITEM_COLUMNS = ["obj_type", "catalog", "namespace", "table_name", "column_name",
                "data_type", "description", "source_ref"]


# ---------------------------------------------------------------- listings

def top_level_namespaces(namespaces: DataFrame, catalog: str = "bank") -> DataFrame:
    """Namespaces of ``catalog`` without a parent, as the crawl visits them."""
    return (namespaces
            .filter((F.col("catalog") == F.lit(catalog)) & F.col("parent").isNull())
            .select("catalog", "namespace")
            .dropDuplicates(["catalog", "namespace"]))


def nested_namespaces(namespaces: DataFrame, catalog: str = "bank") -> DataFrame:
    """Every namespace reachable from a top-level one through parent links, with root and depth.

    A breadth-first walk: each step joins the newest level to its children.
    Only namespaces reached from a root enter, so cycles and broken chains
    are left out; the walk stops when a step adds nothing.
    """
    ns = (namespaces.filter(F.col("catalog") == F.lit(catalog))
          .select("namespace", "parent").dropDuplicates(["namespace", "parent"]))
    level = ns.filter(F.col("parent").isNull()).select("namespace", F.col("namespace").alias("root"),
                                                       F.lit(1).alias("depth"))
    reached = level
    while True:
        children = (ns.filter(F.col("parent").isNotNull()).alias("c")
                    .join(level.alias("p"), F.col("c.parent") == F.col("p.namespace"))
                    .select(F.col("c.namespace"), F.col("p.root"), (F.col("p.depth") + 1).alias("depth")))
        new = children.join(reached.select("namespace"), "namespace", "left_anti").dropDuplicates(["namespace"])
        new = materialize(new)
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        level = new
    return reached.select("namespace", "root", F.col("depth").cast("int"))


def list_tables(tables: DataFrame, namespaces: DataFrame, catalog: str = "bank") -> DataFrame:
    """Non-temporary tables in the top-level namespaces of ``catalog``."""
    top = top_level_namespaces(namespaces, catalog)
    return (tables
            .filter((F.col("catalog") == F.lit(catalog)) & ~F.col("is_temporary"))
            .join(top, ["catalog", "namespace"], "left_semi")
            .select("table_id", "catalog", "namespace", "table_name"))


# ------------------------------------------------------------ descriptions

def description_bounds(rows: DataFrame) -> DataFrame:
    """Per described table: where the schema ends and where the detail section starts.

    ``schema_end`` is the row_no of the first section break (null when the
    description has none); ``detail_no`` the row_no of the detail header.
    """
    return (rows.groupBy("table_id").agg(
        F.min(F.when(is_section_break("col_name"), F.col("row_no"))).alias("schema_end"),
        F.min(F.when(F.col("col_name") == F.lit(DETAIL_HEADER), F.col("row_no"))).alias("detail_no"),
        F.max("row_no").alias("last_row")))


def _schema_rows(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    return (rows.join(bounds.select("table_id", "schema_end"), "table_id")
            .filter(F.col("schema_end").isNull() | (F.col("row_no") < F.col("schema_end"))))


def describe_columns(rows: DataFrame) -> DataFrame:
    """One row per schema row, in schema order; ``ordinal`` is the 1-based schema position.

    Schema rows are the first rows of a description, so a row's position
    among them is its ``row_no``.
    """
    return (_schema_rows(rows, description_bounds(rows))
            .select("table_id", F.col("row_no").cast("int").alias("ordinal"),
                    F.col("col_name").alias("column_name"), "data_type", "comment"))


def table_comments(rows: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """``table_id, comment``: the 'Comment' row that follows the detail header, untrimmed.

    Only tables that have such a row appear.  A column named 'Comment' or
    'UserComment' in the schema never counts.
    """
    bounds = bounds if bounds is not None else description_bounds(rows)
    cands = rows.filter(F.col("col_name") == F.lit(COMMENT_KEY)).select("table_id", "row_no", "data_type")
    return (cands.join(bounds.select("table_id", "detail_no"), "table_id")
            .filter(F.col("row_no") > F.col("detail_no"))
            .groupBy("table_id")
            .agg(F.min_by("data_type", "row_no").alias("comment")))


def describe_tables(rows: DataFrame) -> DataFrame:
    """Per described table: its comment (null if none) and its number of schema rows."""
    bounds = description_bounds(rows)
    n_cols = F.coalesce(F.col("schema_end") - 1, F.col("last_row")).cast("int")
    return (bounds.join(table_comments(rows, bounds), "table_id", "left")
            .select("table_id", "comment", n_cols.alias("n_columns")))


# ------------------------------------------------------------------ crawl

def crawl_scope(tables: DataFrame, namespaces: DataFrame, rows: DataFrame, catalog: str = "bank"):
    """(listed tables, described subset, bounds) for one catalog."""
    listed = list_tables(tables, namespaces, catalog)
    bounds = description_bounds(rows)
    described = listed.join(bounds, "table_id")
    return listed, described, bounds


def crawl_failures(tables: DataFrame, namespaces: DataFrame, rows: DataFrame, catalog: str = "bank") -> DataFrame:
    """Listed tables without any description row; the crawl skips them and goes on."""
    listed = list_tables(tables, namespaces, catalog)
    described = rows.select("table_id").distinct()
    return (listed.join(described, "table_id", "left_anti")
            .select("table_id", "catalog", "namespace", "table_name",
                    F.format_string("cannot describe %s.%s.%s: no description rows",
                                    "catalog", "namespace", "table_name").alias("error")))


def _table_items_from(described: DataFrame, comments: DataFrame) -> DataFrame:
    return (described.join(comments, "table_id")
            .filter(F.col("comment").isNotNull() & (F.col("comment") != ""))
            .select("table_id",
                    F.lit("table").alias("obj_type"), "catalog", "namespace", "table_name",
                    F.lit(None).cast("string").alias("column_name"),
                    F.lit(None).cast("string").alias("data_type"),
                    F.concat(F.col("namespace"), F.lit("."), F.col("table_name"), F.lit(": "),
                             F.col("comment")).alias("description"),
                    F.lit("describe_extended").alias("source_ref")))


def _named_columns(described: DataFrame, rows: DataFrame) -> DataFrame:
    """Named schema rows of the described tables, with name, type and comment trimmed (null becomes empty)."""
    name = blank_to_empty("col_name")
    return (rows.join(described.select("table_id", "catalog", "namespace", "table_name", "schema_end"), "table_id")
            .filter(F.col("schema_end").isNull() | (F.col("row_no") < F.col("schema_end")))
            .filter(name != "")
            .select("table_id", F.col("row_no").cast("int").alias("ordinal"), "catalog", "namespace", "table_name",
                    name.alias("column_name"), blank_to_empty("data_type").alias("data_type"),
                    blank_to_empty("comment").alias("comment")))


def _column_items_from(described: DataFrame, rows: DataFrame) -> DataFrame:
    desc = F.when(F.col("comment") != "", F.col("comment")).otherwise(
        F.concat("column_name", F.lit(" sütunu, tipi: "), "data_type"))
    return _named_columns(described, rows).select(
        "table_id", "ordinal", F.lit("column").alias("obj_type"), "catalog", "namespace", "table_name",
        "column_name", "data_type", desc.alias("description"), F.lit("describe").alias("source_ref"))


def table_items(tables: DataFrame, namespaces: DataFrame, rows: DataFrame, catalog: str = "bank") -> DataFrame:
    """One item per crawled table whose comment is neither null nor empty (white space counts)."""
    _, described, bounds = crawl_scope(tables, namespaces, rows, catalog)
    return _table_items_from(described, table_comments(rows, bounds))


def column_items(tables: DataFrame, namespaces: DataFrame, rows: DataFrame, catalog: str = "bank") -> DataFrame:
    """One item per named schema row; uncommented columns get '<name> sütunu, tipi: <type>'."""
    _, described, _ = crawl_scope(tables, namespaces, rows, catalog)
    return _column_items_from(described, rows)


def suggest_column_comments(tables: DataFrame, namespaces: DataFrame, rows: DataFrame,
                            catalog: str = "bank") -> DataFrame:
    """For each uncommented column, the comment that most columns of the same name and type carry.

    Ties go to the first comment in code-point order.  Without any such
    comment the suggestion is null and ``n_columns`` 0.
    """
    _, described, _ = crawl_scope(tables, namespaces, rows, catalog)
    columns = _named_columns(described, rows)
    same = ["column_name", "data_type"]
    used = columns.filter("comment != ''").groupBy(*same, "comment").agg(F.count("*").alias("n"))
    # Written out first: both sides of the join are then plain shuffles, which Spark can split at a common name.
    best = materialize(used.groupBy(*same).agg(F.min(F.struct((-F.col("n")).alias("n"), "comment")).alias("best")))
    return columns.filter("comment = ''").join(best, same, "left").select(
        "table_id", "ordinal", "catalog", "namespace", "table_name", *same,
        F.col("best.comment").alias("suggestion"), F.coalesce(-F.col("best.n"), F.lit(0)).alias("n_columns"))


def extract_items(tables: DataFrame, namespaces: DataFrame, rows: DataFrame, catalog: str = "bank") -> DataFrame:
    """Table and column items of a whole catalog; ordinal 0 marks the table's own item."""
    _, described, bounds = crawl_scope(tables, namespaces, rows, catalog)
    t = _table_items_from(described, table_comments(rows, bounds)).withColumn("ordinal", F.lit(0))
    c = _column_items_from(described, rows)
    cols = ["table_id", "ordinal"] + ITEM_COLUMNS
    return t.select(*cols).unionByName(c.select(*cols))


def documentation_coverage(tables: DataFrame, rows: DataFrame) -> DataFrame:
    """Per described non-temporary table: named columns, commented columns, table comment present."""
    bounds = description_bounds(rows)
    schema = _schema_rows(rows, bounds)
    name_ok = blank_to_empty("col_name") != ""
    counts = schema.groupBy("table_id").agg(
        F.count(F.when(name_ok, 1)).cast("int").alias("n_columns"),
        F.count(F.when(name_ok & (blank_to_empty("comment") != ""), 1)).cast("int").alias("n_commented"))
    comments = table_comments(rows, bounds)
    listed = tables.filter(~F.col("is_temporary")).select("table_id", "catalog", "namespace", "table_name")
    return (listed.join(bounds.select("table_id"), "table_id")
            .join(counts, "table_id", "left")
            .join(comments, "table_id", "left")
            .select("table_id", "catalog", "namespace", "table_name",
                    F.coalesce("n_columns", F.lit(0)).cast("int").alias("n_columns"),
                    F.coalesce("n_commented", F.lit(0)).cast("int").alias("n_commented"),
                    F.coalesce(blank_to_empty("comment") != "", F.lit(False)).alias("has_table_comment")))


def legacy_crawl_items(tables: DataFrame, namespaces: DataFrame, rows: DataFrame, catalog: str = "bank") -> DataFrame:
    """Items exactly as the first crawler produced them, quirks kept.

    Column rows: every row before the metadata or detail section whose
    trimmed name is neither empty nor a '#' header, so repeated partition
    columns and partition transforms ('Part 0') become items too.  Table
    comment: the last row anywhere whose name contains 'Comment' (its type
    text, else its comment), so a 'UserComment' column can stand in for it.
    """
    listed = list_tables(tables, namespaces, catalog)
    stop = rows.groupBy("table_id").agg(
        F.min(F.when(F.col("col_name").isin(METADATA_HEADER, DETAIL_HEADER), F.col("row_no"))).alias("stop"),
        F.max_by(F.when(F.col("data_type") != "", F.col("data_type")).otherwise(F.col("comment")),
                 F.when(F.col("col_name").contains(COMMENT_KEY), F.col("row_no"))).alias("legacy_comment"))
    described = listed.join(stop, "table_id")
    before = rows.join(described.select("table_id", "stop"), "table_id").filter(
        F.col("stop").isNull() | (F.col("row_no") < F.col("stop")))
    skipped = is_section_break("col_name")
    kept = before.filter(~skipped)
    # Position among kept rows = row_no minus the skipped rows in front of it;
    # skipped rows are section headers and blank rows, a handful per table.
    gaps = before.filter(skipped).select("table_id", F.col("row_no").alias("gap_no"))
    n_gaps = (kept.select("table_id", "row_no").join(gaps, "table_id")
              .filter(F.col("gap_no") < F.col("row_no"))
              .groupBy("table_id", "row_no").agg(F.count("*").alias("n_gaps")))
    kept = kept.join(n_gaps, ["table_id", "row_no"], "left")
    name = blank_to_empty("col_name")
    dtype = blank_to_empty("data_type")
    cmt = blank_to_empty("comment")
    cols = (kept.join(described.select("table_id", "catalog", "namespace", "table_name"), "table_id")
            .select("table_id",
                    (F.col("row_no") - F.coalesce("n_gaps", F.lit(0))).cast("int").alias("ordinal"),
                    F.lit("column").alias("obj_type"), "catalog", "namespace", "table_name",
                    name.alias("column_name"), dtype.alias("data_type"),
                    F.when(cmt != "", cmt).otherwise(F.concat(name, F.lit(" sütunu, tipi: "), dtype)).alias("description"),
                    F.lit("describe").alias("source_ref")))
    tbl = (described.filter(F.col("legacy_comment").isNotNull() & (F.col("legacy_comment") != ""))
           .select("table_id", F.lit(0).alias("ordinal"), F.lit("table").alias("obj_type"),
                   "catalog", "namespace", "table_name",
                   F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("data_type"),
                   F.concat(F.col("namespace"), F.lit("."), F.col("table_name"), F.lit(": "),
                            F.col("legacy_comment")).alias("description"),
                   F.lit("describe_extended").alias("source_ref")))
    out_cols = ["table_id", "ordinal"] + ITEM_COLUMNS
    return tbl.select(*out_cols).unionByName(cols.select(*out_cols))
