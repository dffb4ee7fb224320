"""URL filter: listed hosts and paths, then labelled purity of generalised path templates."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_search.sources.tables import new_output_dir
from catalog_search.workers import ensure_importable

#: A node with more distinct children than this has a variable segment.
MAX_CHILDREN = 50
#: Variable segments that a template tells apart.
MAX_VARIABLE = 8
VARIABLE = "*/"  # no segment holds a slash
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-case host: from the first ``://`` to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path: what follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that covers the address, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written and read again: unlike a checkpoint, this also resets Spark's estimate of its size."""
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _templates(paths: DataFrame) -> DataFrame:
    """Add each path's ``template``: its segments, variable ones replaced by ``*``.

    In one step, all nodes of all levels with more than ``MAX_CHILDREN`` children get a
    variable segment.  That joins the nodes below it, which may then have too many
    children themselves, so the number of steps is that of variable segments
    in a row, not the depth.  After ``MAX_VARIABLE`` of them, what follows is one
    variable rest, ``**``.
    """
    paths = _stored(paths.withColumn("template", F.col("segments")), "url-templates")
    for _ in range(MAX_VARIABLE):
        above = F.aggregate("template", F.array(F.lit(0).cast("bigint")),
                            lambda hashes, s: F.array_append(hashes, F.xxhash64(F.element_at(hashes, -1), s)))
        steps = paths.select("host", "segments", F.posexplode(F.arrays_zip(above.alias("node"), F.col("template").alias("child"))).alias(
            "level", "step")).select("host", "segments", "level", "step.*").where("child IS NOT NULL")
        variable = F.col("child") == VARIABLE
        # The node above a variable segment has no other children than that.
        nodes = (steps.groupBy("host", "node").agg(F.approx_count_distinct("child").alias("children"), F.max(variable).alias("some"), F.min(variable).alias("all"))
                 .where((F.col("children") > MAX_CHILDREN) | F.col("some")).where(~F.col("all")).select("host", "node"))
        found = _stored(steps.join(_stored(nodes, "url-nodes"), ["host", "node"]).groupBy("host", "segments").agg(
            F.collect_set("level").alias("levels")), "url-levels")
        if found.isEmpty():
            break
        paths = _stored(paths.join(found, ["host", "segments"], "left").withColumn("template", F.when(
            F.col("levels").isNotNull(), F.transform("template", lambda s, i: F.when(F.array_contains("levels", i), VARIABLE).otherwise(s))).otherwise(
            F.col("template"))).drop("levels"), "url-templates")
    seen = F.aggregate("template", F.struct(F.lit(0).alias("n"), F.lit(0).alias("at"), F.lit(0).alias("end")), lambda x, s: F.struct(
        (x["n"] + (s == VARIABLE).cast("int")).alias("n"), (x["at"] + 1).alias("at"),
        F.when((s == VARIABLE) & (x["n"] + 1 == MAX_VARIABLE), x["at"] + 1).otherwise(x["end"]).alias("end")))["end"]
    whole = F.transform("template", lambda s: F.when(s == VARIABLE, "*").otherwise(s))
    cut = F.concat(F.slice(whole, F.lit(1), F.col("end")), F.array(F.lit("**")))
    return paths.withColumn("end", seen).withColumn("template", F.array_join(
        F.when((F.col("end") > 0) & (F.col("end") < F.size("template")), cut).otherwise(whole), "/")).drop("end")


def merged_branches(templates: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
    """Labelled and good pages of the branch that each of a host's templates belongs to.

    From the deepest level up, siblings join their parent.  While one's share of
    good pages differs significantly from that of all together, the most
    different one is set apart as a branch of its own and no longer counts.
    """
    levels: dict[int, dict[str, list[int]]] = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    depth = lambda node: node.count("/") + 1 if node else 0
    for node, (n, good) in templates.items():
        levels[depth(node)][node] = [n, good]
    branches = {}
    for level in range(max(levels, default=0), 0, -1):
        families = defaultdict(dict)
        for node, counts in levels[level].items():
            families[node.rpartition("/")[0]][node] = counts
        for parent, family in families.items():
            while True:
                n, good = (sum(c[k] for c in family.values()) for k in (0, 1))
                rate = good / max(n, 1)
                spread = rate * (1 - rate)
                # Squared distance from the shared rate in standard errors.
                far = {node: (g / m - rate) ** 2 * m / spread for node, (m, g) in family.items() if m and spread}
                most = max(far, key=far.get, default=None)
                if most is None or far[most] <= 1.96**2:
                    break
                branches[most] = tuple(family.pop(most))
            above = levels[level - 1][parent]
            above[0] += n
            above[1] += good
    branches[""] = tuple(levels[0][""])
    found = {}
    for template in templates:
        node = template
        while node not in branches:
            node = node.rpartition("/")[0]
        found[template] = branches[node]
    return found


def _merge(host: pa.Table) -> pa.Table:
    names, n, good = (host.column(c).to_pylist() for c in ("template", "n", "good"))
    found = merged_branches({t: (a, b) for t, a, b in zip(names, n, good)})
    return pa.table({"host": host.column("host"), "template": host.column("template"),
                     "n": pa.array([found[t][0] for t in names], pa.int64()),
                     "good": pa.array([found[t][1] for t in names], pa.int64())})


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], min_purity: float = 0.5,
               strength: float = 10.0) -> DataFrame:
    """Allow or block every page by its address.

    Per host, paths form a tree of segments.  Segments with digits, and all
    children of a node with more than ``MAX_CHILDREN`` of them, become ``*``.
    Siblings whose shares of good pages do not differ significantly are merged,
    from the deepest level up.  A template's purity is its branch's share of
    good pages, smoothed towards its host's, and that towards the overall
    share, each with ``strength`` pages.  Templates below ``min_purity`` are blocked.  The
    longest matching entry of ``rules`` overrides this.

    ``pages`` has page_id and url, ``labels`` page_id and good (boolean).
    Returns page_id, host, path, rule, verdict, template and purity, one row per
    input row.  A null url, or one without ``://``, has an empty host and path.
    """
    ensure_importable(pages.sparkSession)
    url = F.col("url")
    segments = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""),
                           lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    shaped = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path")).withColumn("segments", segments)
    known = labels.where("page_id IS NOT NULL AND good IS NOT NULL").groupBy("page_id").agg(
        F.min("good").cast("int").alias("good"))
    keys = ["host", "segments"]
    paths = _templates(shaped.join(known, "page_id", "left").groupBy(*keys).agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")))
    total = lambda *by: paths.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    smooth = lambda prior: (F.col("good") + strength * prior) / (F.col("n") + strength)
    every = total().select(F.coalesce(F.col("good") / F.when(F.col("n") > 0, F.col("n")), F.lit(1.0)).alias("share"))
    hosts = total("host").crossJoin(F.broadcast(every)).select("host", smooth(F.col("share")).alias("host_purity"))
    branches = total("host", "template").groupBy("host").applyInArrow(
        _merge, "host string, template string, n bigint, good bigint")
    purity = branches.join(hosts, "host").select("host", "template", smooth(F.col("host_purity")).alias("purity"))
    judged = paths.join(purity, ["host", "template"]).select(*keys, "template", "purity")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    verdict = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    if rules:
        verdict = F.coalesce(F.try_element_at(listed, F.col("rule")), verdict)
    return (shaped.join(judged, keys).withColumn("rule", rule)
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity"))
