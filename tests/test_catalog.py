"""Crawling descriptions into items, on small made-up catalogs."""

from pyspark.sql import functions as F

from catalog_search.operators import catalog as cat

NS = "namespace_path string, catalog string, namespace string, parent string"
TABLES = "table_id bigint, catalog string, namespace string, table_name string, is_temporary boolean"
ROWS = "table_id bigint, row_no int, col_name string, data_type string, comment string"


def _catalog(spark):
    ns = spark.createDataFrame([("bank.gold", "bank", "gold", None), ("bank.gold.archive", "bank", "gold.archive", "gold"),
                                ("bank.a.b", "bank", "a.b", "a.x"), ("ops.etl", "ops", "etl", None)], NS)
    tables = spark.createDataFrame([(1, "bank", "gold", "payment", False), (2, "bank", "gold", "plain", False),
                                    (3, "bank", "gold", "broken", False), (4, "bank", "gold.archive", "old", False),
                                    (5, "bank", "", "tmp_view", True), (6, "ops", "etl", "jobs", False)], TABLES)
    desc = [
        # payment: commented, padded comment, blank comment, partition column listed again
        (1, 1, "amount", "decimal(18,2)", "\t Amount \n"), (1, 2, "method", "string", None),
        (1, 3, "UserComment", "string", "  "), (1, 4, "", "", ""), (1, 5, "# Partition Information", "", ""),
        (1, 6, "# col_name", "data_type", "comment"), (1, 7, "method", "string", None),
        (1, 8, "", "", ""), (1, 9, "# Detailed Table Information", "", ""), (1, 10, "Name", "bank.gold.payment", ""),
        (1, 11, "Comment", "Loan payments", ""), (1, 12, "Provider", "parquet", ""),
        # plain: no table comment, a column named Comment in the schema
        (2, 1, "Comment", "string", "free"), (2, 2, "addr", "struct<city:string>", " "),
        (2, 3, "", "", ""), (2, 4, "# Detailed Table Information", "", ""), (2, 5, "Name", "bank.gold.plain", ""),
        (4, 1, "x", "int", "old"), (6, 1, "y", "int", "ops"),
    ]
    rows = spark.createDataFrame(desc, ROWS)
    return tables, ns, rows


def test_listing_and_failures(spark):
    tables, ns, rows = _catalog(spark)
    assert sorted(r.table_id for r in cat.list_tables(tables, ns).collect()) == [1, 2, 3]
    assert [r.table_id for r in cat.crawl_failures(tables, ns, rows).collect()] == [3]
    nested = {r.namespace: (r.root, r.depth) for r in cat.nested_namespaces(ns).collect()}
    assert nested == {"gold": ("gold", 1), "gold.archive": ("gold", 2)}


def test_table_comments_and_columns(spark):
    tables, ns, rows = _catalog(spark)
    t = {r.table_id: (r.comment, r.n_columns) for r in cat.describe_tables(rows).collect()}
    assert t[1] == ("Loan payments", 3) and t[2] == (None, 2)
    items = cat.extract_items(tables, ns, rows).orderBy("table_id", "ordinal").collect()
    got = [(r.table_id, r.ordinal, r.obj_type, r.column_name, r.description) for r in items]
    assert got == [
        (1, 0, "table", None, "gold.payment: Loan payments"),
        (1, 1, "column", "amount", "Amount"),
        (1, 2, "column", "method", "method sütunu, tipi: string"),
        (1, 3, "column", "UserComment", "UserComment sütunu, tipi: string"),
        (2, 1, "column", "Comment", "free"),
        (2, 2, "column", "addr", "addr sütunu, tipi: struct<city:string>"),
    ]


def test_legacy_quirks(spark):
    tables, ns, rows = _catalog(spark)
    legacy = cat.legacy_crawl_items(tables, ns, rows).orderBy("table_id", "ordinal").collect()
    pay = [(r.ordinal, r.column_name) for r in legacy if r.table_id == 1]
    # The partition column appears twice; the table comment is the last '...Comment...' row.
    assert pay == [(0, None), (1, "amount"), (2, "method"), (3, "UserComment"), (4, "method")]
    plain = [r for r in legacy if r.table_id == 2 and r.obj_type == "table"]
    assert plain[0].description == "gold.plain: string"


def test_coverage(spark):
    tables, ns, rows = _catalog(spark)
    cov = {r.table_id: (r.n_columns, r.n_commented, r.has_table_comment)
           for r in cat.documentation_coverage(tables, rows).collect()}
    assert cov[1] == (3, 1, True) and cov[2] == (2, 1, False) and cov[6] == (1, 1, False)
    assert 5 not in cov and 3 not in cov


def test_items_are_independent_of_partitioning(spark):
    tables, ns, rows = _catalog(spark)
    a = sorted(map(tuple, cat.extract_items(tables, ns, rows).collect()))
    b = sorted(map(tuple, cat.extract_items(tables.repartition(3), ns, rows.repartition(5, F.col("row_no"))).collect()))
    assert a == b
