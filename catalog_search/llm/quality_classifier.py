"""Quality classifier trained by co-training on text and metadata."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_search.llm.columns import words
from catalog_search.sources.tables import written

TEXT_FEATURES, PAGE_FEATURES = 2**16, 2**10
#: Bounds of the labelled and pseudo-labelled rows that a classifier is fitted on.
MAX_LABELLED, MAX_PSEUDO = 10_000, 10_000
#: Files that the training sample is spread over.
FIT_TASKS = 4
HELD_OUT = 5  # every fifth labelled document calibrates the scores
VIEWS = ("text", "page")


def features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and the two views as sparse vectors.

    The text view hashes lower-case words without punctuation, and word shapes
    (runs of capitals, small letters and digits).  The page view hashes
    language, source, length and line structure.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Lu}+", "A"), r"\p{Ll}+", "a"), r"\d+", "0")
    plain = F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    lines = F.size(F.split(text, "\n"))
    bucket = lambda x: F.floor(F.log2(1 + x)).cast("string")
    d = docs.select("doc_id", F.xxhash64("text").alias("version"),
                    F.concat(words(plain), words(shape)).alias("words"),
                    F.col("lang").alias("page_lang"), F.col("source").alias("page_source"),
                    bucket(F.char_length(text)).alias("page_chars"), bucket(lines).alias("page_lines"),
                    bucket(F.char_length(text) / lines).alias("page_line_chars"))
    hashed = HashingTF(numFeatures=TEXT_FEATURES, binary=True, inputCol="words", outputCol="text_x").transform(d)
    page = [c for c in d.columns if c.startswith("page_")]
    hashed = FeatureHasher(numFeatures=PAGE_FEATURES, inputCols=page, outputCol="page_x").transform(hashed)
    return hashed.select("doc_id", "version", "text_x", "page_x")


def _fit(rows: DataFrame, x: str, label: str, reg: float = 0.002) -> LogisticRegressionModel:
    """Logistic regression with an L1 penalty: a few telling words count, the many chance ones do not."""
    return LogisticRegression(featuresCol=x, labelCol=label, regParam=reg, elasticNetParam=1.0, maxIter=20,
                              rawPredictionCol="raw", probabilityCol="p", predictionCol="class").fit(rows)


def _margin(rows: DataFrame, model: LogisticRegressionModel, name: str) -> DataFrame:
    scored = model.transform(rows).withColumn(name, F.get(vector_to_array("raw"), F.lit(1)))
    return scored.drop("raw", "p", "class")


def _sample(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows whose keys hash lowest: the same ones on every run."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)


def _examples(table: DataFrame, chosen: DataFrame, on: list[str]) -> DataFrame:
    """The features of the ``chosen`` documents (few enough to broadcast), each text once."""
    return table.join(F.broadcast(chosen), on).dropDuplicates(["doc_id", "version"])


def score_documents(docs: DataFrame, labels: DataFrame, rounds: int = 2, confident: float = 3.0,
                    max_labelled: int = MAX_LABELLED, max_pseudo: int = MAX_PSEUDO,
                    min_score: float = 0.5) -> DataFrame:
    """Probability that each document is good, from its text and its metadata.

    ``labels`` has doc_id and good (boolean).  Two logistic regressions start
    from the labelled documents.  In each round either one judges all unlabelled
    documents and labels those of which it is sure (log odds beyond
    ``confident``) for the other one to learn from.  A held-out fifth of the
    labelled documents calibrates both scores, and their calibrated log odds add
    up, less the prior counted twice.

    A fit reads at most ``max_labelled`` labelled and ``max_pseudo``
    pseudo-labelled documents, those whose keys hash lowest.  Returns doc_id,
    score, text_score, page_score and kept (``score >= min_score``), one row per
    input row.  Without labels of both kinds every score is null and every
    document is kept.
    """
    known = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg(
        F.min("good").cast("double").alias("label"))
    known = written(_sample(known, max_labelled), "known-labels")
    scored = written(features(docs), "features")
    pool = written(_examples(scored, known, ["doc_id"]).withColumn(
        "held_out", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(HELD_OUT)) == 0).repartition(FIT_TASKS, "doc_id"),
        "labelled-sample")
    if pool.groupBy("held_out").agg(F.count_distinct("label").alias("n")).where("n = 2").count() < 2:
        nothing = F.lit(None).cast("double")
        return scored.select("doc_id", nothing.alias("score"), nothing.alias("text_score"),
                             nothing.alias("page_score"), F.lit(True).alias("kept"))
    own = pool.where("NOT held_out").select("text_x", "page_x", F.col("label").alias("text_y"), F.col("label").alias("page_y"))
    unlabelled = scored.where("doc_id IS NOT NULL").join(F.broadcast(known), "doc_id", "left_anti")
    train = own
    for k in range(rounds + 1):
        models = {v: _fit(train.where(f"{v}_y IS NOT NULL"), f"{v}_x", f"{v}_y") for v in VIEWS}
        if k < rounds:
            judged = unlabelled
            for v in VIEWS:
                judged = _margin(judged, models[v], f"{v}_m")
            opinion = {v: F.when(F.abs(f"{v}_m") > confident, (F.col(f"{v}_m") > 0).cast("double")) for v in VIEWS}
            sure = written(judged.select("doc_id", "version", opinion["page"].alias("text_y"), opinion["text"].alias("page_y"))
                           .where("text_y IS NOT NULL OR page_y IS NOT NULL").distinct(), "pseudo-labels")
            taught = _examples(scored, _sample(sure, max_pseudo), ["doc_id", "version"])
            train = written(own.unionByName(taught.select(own.columns)).repartition(FIT_TASKS), "training-sample")
    held = pool.where("held_out")
    odds: dict[str, Column] = {}
    for v in VIEWS:
        held = _margin(held, models[v], f"{v}_m")
        scored = _margin(scored, models[v], f"{v}_m")
        one = VectorAssembler(inputCols=[f"{v}_m"], outputCol="m")
        scale = _fit(one.transform(held), "m", "label", reg=0.0)
        odds[v] = F.col(f"{v}_m") * float(scale.coefficients[0]) + float(scale.intercept)
    good = held.agg(F.avg("label")).first()[0]
    chance = lambda x: 1 / (1 + F.exp(-x))
    prior = F.log(F.lit(good / (1 - good)))
    return scored.select("doc_id", chance(odds["text"] + odds["page"] - prior).alias("score"),
                         chance(odds["text"]).alias("text_score"), chance(odds["page"]).alias("page_score")
                         ).withColumn("kept", F.col("score") >= min_score)
