"""Blocked nearest-neighbour search: a per-block top-k kernel run by Spark.

Many texts can share one vector (equal descriptions), so points are first
reduced to distinct vectors with the smallest text keys of each; more keys
than a query asks for can never be among its results.

Queries and vectors are then cut into hash blocks (``qb`` of the query key,
``vb`` of the vector).  Each query row is sent to every vector block of its
group and each vector to every query block, so a task sees one (query block,
vector block) pair: bounded memory whatever the data size, and no row per
(query, point) pair is ever produced.  Blocks are as large as a task's memory
allows, because every further block sends the other side's rows once more.
The task scores the block with one matrix product (NumPy/BLAS on Arrow
batches), keeps only each query's top k and emits at most k rows per query.
Those partial lists are merged per query by a window limited to k rows.

Exactness: the matrix product only preselects, in single precision with its error allowed for.  Every vector whose
preselection score may be among the k best is re-scored with the exact
formula in double, and the final order is (distance, text_id), so results
equal a brute-force search.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_search.sources.tables import materialize
from catalog_search.workers import ensure_importable

#: Vectors of one side that a task holds at a time; the kernel needs a few times as much.
BLOCK_BYTES = 64 * 2**20

#: Numbers of a side's vectors that are copied at a time to compare pairs exactly.
PAIR_CELLS = 2**20

#: Vectors longer than this are compared in double precision throughout, as their squares may not fit into single precision.
SINGLE_NORM = 1e15

OUT_SCHEMA = "qid bigint, text_id bigint, distance double, rank int, tag int, k int"


def _pair_distances(metric: str, Q: np.ndarray, P: np.ndarray, qrows: np.ndarray, pcols: np.ndarray,
                    qnorm: np.ndarray, pnorm: np.ndarray) -> np.ndarray:
    """Exact distances for (query row, point) pairs, each pair on its own (equal rows, equal results).

    The vectors of the pairs are laid side by side, ``PAIR_CELLS`` numbers at a time.
    """
    few = max(1, PAIR_CELLS // max(1, P.shape[1]))
    if len(qrows) > few:
        return np.concatenate([_pair_distances(metric, Q, P, qrows[at:at + few], pcols[at:at + few], qnorm, pnorm)
                               for at in range(0, len(qrows), few)])
    if metric == "l2":
        diff = P[pcols] - Q[qrows]
        return np.sqrt((diff * diff).sum(axis=1))
    return 1.0 - (P[pcols] * Q[qrows]).sum(axis=1) / (pnorm[pcols] * qnorm[qrows])


def _single_sides(metric: str, Q: np.ndarray, P: np.ndarray, qnorm: np.ndarray, pnorm: np.ndarray):
    """Queries and points in single precision, whose products rise with the distance, and each query's largest error.

    For 'l2', further columns hold the squared lengths, so that one matrix product gives squared distances.
    """
    unit = (Q.shape[1] + 8) * 2.0**-24  # a sum of so many products, each rounded
    if metric == "cosine":
        return (Q / -qnorm[:, None]).astype(np.float32), (P / pnorm[:, None]).astype(np.float32), np.full(len(Q), unit)
    side = lambda *columns: np.concatenate(columns, axis=1, dtype=np.float32, casting="same_kind")
    queries = side(-2.0 * Q, np.ones((len(Q), 1)), (qnorm * qnorm)[:, None])
    points = side(P, (pnorm * pnorm)[:, None], np.ones((len(P), 1)))
    return queries, points, unit * (qnorm + pnorm.max()) ** 2


def _empty() -> pd.DataFrame:
    return pd.DataFrame({"qid": pd.Series([], dtype="int64"), "text_id": pd.Series([], dtype="int64"),
                         "distance": pd.Series([], dtype="float64"), "rank": pd.Series([], dtype="int32"),
                         "tag": pd.Series([], dtype="int32"), "k": pd.Series([], dtype="int32")})


def make_kernel(metric: str, exclude_self: bool, chunk_cells: int = 8_000_000, decimals: int | None = None):
    """Build the cogroup function for ``metric`` ('l2' or 'cosine'), with distances rounded to ``decimals`` if given.

    A point has one ``text_id`` or, in ascending order, the ``text_ids`` that share its vector.

    Per chunk of queries: one matrix product gives preselection scores; a bound
    on each query's k-th best score selects the vectors that are re-scored
    exactly; their texts are ranked by (distance, text_id), each text kept once
    at its best distance.
    """
    spare = 1 if exclude_self else 0  # a query's own text takes up a place before it is left out

    def kernel(qdf: pd.DataFrame, vdf: pd.DataFrame) -> pd.DataFrame:
        if len(qdf) == 0 or len(vdf) == 0:
            return _empty()
        qdf = qdf.sort_values("qid", kind="stable")
        qids_all = qdf["qid"].to_numpy(np.int64)
        Q = np.stack(qdf["embedding"].to_numpy()).astype(np.float64)
        P = np.stack(vdf["embedding"].to_numpy()).astype(np.float64)
        if "text_ids" in vdf.columns:
            tids = np.concatenate(vdf["text_ids"].to_numpy()).astype(np.int64)
            n_texts = vdf["text_ids"].str.len().to_numpy(np.int64)
        else:
            tids, n_texts = vdf["text_id"].to_numpy(np.int64), np.ones(len(vdf), np.int64)
        first_text = np.cumsum(n_texts) - n_texts
        ks_all = qdf["k"].to_numpy(np.int64)
        tags_all = qdf["tag"].to_numpy(np.int32) if "tag" in qdf.columns else np.zeros(len(qdf), np.int32)
        pn2 = (P * P).sum(axis=1)
        pnorm = np.sqrt(pn2)
        qn2_all = (Q * Q).sum(axis=1)
        qnorm_all = np.sqrt(qn2_all)
        finite_pn2 = pn2[np.isfinite(pn2)]
        pn2_max = float(finite_pn2.max()) if len(finite_pn2) else 0.0
        points_finite = len(finite_pn2) == len(pn2) and (metric == "l2" or bool((pnorm > 0).all()))
        # Preselection needs no more than single precision, as long as its error counts as tolerance.
        single = (points_finite and bool(np.isfinite(qnorm_all).all()) and max(pnorm.max(), qnorm_all.max()) < SINGLE_NORM
                  and (metric == "l2" or bool((qnorm_all > 0).all())))
        if single:
            q_side, p_side, error = _single_sides(metric, Q, P, qnorm_all, pnorm)
        # A query key may carry several vectors (one per stored row of an
        # item); its score against a point is the best over them.
        uq, start = np.unique(qids_all, return_index=True)
        multi = len(uq) != len(qids_all)
        # A text with several vectors appears this often at most.
        copies = np.unique(tids, return_counts=True)[1]
        most_copies, n_extra = int(copies.max()), len(tids) - len(copies)
        V = len(P)
        out = []
        chunk = max(1, int(chunk_cells // max(1, V)))
        for c0 in range(0, len(uq), chunk):
            c_ids = uq[c0:c0 + chunk]
            r0 = int(start[c0])
            r1 = int(start[c0 + chunk]) if c0 + chunk < len(uq) else len(qids_all)
            tol = 1e-9 * (qn2_all[r0:r1] + pn2_max + 1.0) if metric == "l2" else np.full(r1 - r0, 1e-9)
            if single:
                score = q_side[r0:r1] @ p_side.T
                tol += 2 * error[r0:r1]
            else:
                score = Q[r0:r1] @ P.T
                if metric == "l2":
                    score *= -2.0
                    score += pn2[None, :]
                    score += qn2_all[r0:r1, None]
                else:
                    score /= pnorm[None, :]
                    score /= qnorm_all[r0:r1, None]
                    np.subtract(1.0, score, out=score)
            if decimals is not None:  # distances this close may be equal once rounded
                step = 10.0**-decimals
                tol += step * (2 * (qnorm_all[r0:r1] + np.sqrt(pn2_max)) + step if metric == "l2" else 1)
            clean = points_finite and bool(np.isfinite(qn2_all[r0:r1]).all())
            if metric == "cosine":
                clean = clean and bool((qnorm_all[r0:r1] > 0).all())
            if not clean:
                score[~np.isfinite(score)] = np.inf
            if multi:
                bounds = start[c0:c0 + len(c_ids)] - r0
                best = np.minimum.reduceat(score, bounds, axis=0)
                tol = np.maximum.reduceat(tol, bounds)
                first_row = start[c0:c0 + len(c_ids)]
            else:
                best = score
                first_row = np.arange(r0, r1)
            ks = ks_all[first_row]
            # So many nearest vectors are sure to hold enough different texts.
            need = ks + spare
            take = np.minimum(np.minimum(need + n_extra, (need - 1) * most_copies + 1), V)
            jj, cc = _within_reach(best, take, tol)
            if not clean:
                reached = best[jj, cc] < np.inf
                jj, cc = jj[reached], cc[reached]
            if not len(jj):
                continue
            if multi:
                counts = np.diff(np.r_[start[c0:c0 + len(c_ids)], r1])
                rep = np.repeat(np.arange(len(jj)), counts[jj])
                offs = np.arange(len(rep)) - np.repeat(np.cumsum(counts[jj]) - counts[jj], counts[jj])
                rows = first_row[jj][rep] + offs
                d_all = _pair_distances(metric, Q, P, rows, cc[rep], qnorm_all, pnorm)
                exact = np.minimum.reduceat(d_all, np.r_[0, np.cumsum(counts[jj])[:-1]])
            else:
                exact = _pair_distances(metric, Q, P, first_row[jj], cc, qnorm_all, pnorm)
            if decimals is not None:
                exact = exact.round(decimals)
            order = np.lexsort((exact, jj))
            jj, cc, exact = jj[order], cc[order], exact[order]
            # Leave out vectors behind enough texts, then list the texts of the others.
            lens = np.minimum(n_texts[cc], need[jj])
            before = np.cumsum(lens) - lens
            new_query = np.r_[True, jj[1:] != jj[:-1]]
            new_distance = new_query | np.r_[True, exact[1:] != exact[:-1]]
            nearer = (before[np.flatnonzero(new_distance)][np.cumsum(new_distance) - 1]
                      - before[np.flatnonzero(new_query)][np.cumsum(new_query) - 1])
            keep = nearer <= (need[jj] - 1) * most_copies
            jj, cc, exact, lens = jj[keep], cc[keep], exact[keep], lens[keep]
            pair = np.repeat(np.arange(len(jj)), lens)
            ct = tids[first_text[cc][pair] + np.arange(len(pair)) - (np.cumsum(lens) - lens)[pair]]
            jj, exact = jj[pair], exact[pair]
            if exclude_self:
                other = ct != c_ids[jj]
                jj, ct, exact = jj[other], ct[other], exact[other]
            order = np.lexsort((ct, exact, jj))
            jj, ct, exact = jj[order], ct[order], exact[order]
            if most_copies > 1:
                # Keep each text once per query: its first (best) occurrence.
                o2 = np.lexsort((np.arange(len(jj)), ct, jj))
                firsts = np.ones(len(o2), dtype=bool)
                firsts[1:] = (jj[o2][1:] != jj[o2][:-1]) | (ct[o2][1:] != ct[o2][:-1])
                keep = np.zeros(len(jj), dtype=bool)
                keep[o2[firsts]] = True
                jj, ct, exact = jj[keep], ct[keep], exact[keep]
            if not len(jj):
                continue
            grp_start = np.r_[0, np.flatnonzero(jj[1:] != jj[:-1]) + 1]
            lens = np.diff(np.r_[grp_start, len(jj)])
            rank = np.arange(len(jj)) - np.repeat(grp_start, lens) + 1
            ok = rank <= ks[jj]
            out.append(pd.DataFrame({"qid": c_ids[jj[ok]], "text_id": ct[ok], "distance": exact[ok],
                                     "rank": rank[ok].astype(np.int32), "tag": tags_all[first_row[jj[ok]]],
                                     "k": ks[jj[ok]].astype(np.int32)}))
        if not out:
            return _empty()
        return pd.concat(out, ignore_index=True)

    return kernel


def _within_reach(scores: np.ndarray, take: np.ndarray, tol: np.ndarray, fold: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of all scores that may be among the ``take`` smallest of their row, give or take ``tol``.

    With many columns, the smallest scores of ``fold`` columns each are compared first.  That is
    several times faster than ordering all scores and lets only few more pass.
    """
    n, width = scores.shape
    most, wide = int(take.max()), width // fold
    folded = scores
    if wide >= 4 * most:
        parts = scores[:, :wide * fold].reshape(n, fold, wide)
        folded = np.concatenate([parts.min(axis=1), scores[:, wide * fold:]], axis=1)
    lowest = np.partition(folded, most - 1, axis=1)[:, :most]
    lowest.sort(axis=1)
    bound = lowest[np.arange(n), take - 1].astype(np.float64) + tol
    rows, cols = np.nonzero(folded <= bound[:, None])
    if folded is scores:
        return rows, cols
    behind = cols >= wide  # columns left over from folding stand for themselves
    in_part = parts[rows[~behind], :, cols[~behind]] <= bound[rows[~behind], None]
    pair, part = np.nonzero(in_part)
    return (np.concatenate([rows[~behind][pair], rows[behind]]),
            np.concatenate([part * wide + cols[~behind][pair], cols[behind] - wide + wide * fold]))


def rows_per_block(dims: int) -> int:
    """How many vectors of a length fit into ``BLOCK_BYTES`` as doubles."""
    return max(1, BLOCK_BYTES // (8 * max(1, dims)))


def block_counts(n_queries: int, n_points: int, query_block: int, point_block: int,
                 min_tasks: int) -> tuple[int, int]:
    """Numbers of query and point blocks: bounded block sizes, enough tasks to keep cores busy."""
    nq = max(1, math.ceil(n_queries / query_block))
    nv = max(1, math.ceil(n_points / point_block))
    while nq * nv < min_tasks and (n_queries / (nq + 1) >= 64):
        nq += 1
    return nq, nv


def merge_partial(partial: DataFrame, max_k: int, k: int | None = None) -> DataFrame:
    """Merge per-block top-k lists into one per query: each text once, at its smallest distance.

    ``partial`` carries each query's ``k`` (or pass one ``k`` for all).  One
    shuffle on ``qid``; both windows then run within that partitioning, and
    the literal ``max_k`` bound lets Spark limit each window group early.
    """
    by_qid = partial.drop("rank", "tag").repartition("qid")
    if k is not None:
        by_qid = by_qid.withColumn("k", F.lit(k))
    once = (by_qid.withColumn("_r", F.row_number().over(Window.partitionBy("qid", "text_id").orderBy("distance")))
            .filter(F.col("_r") == 1).drop("_r"))
    w = Window.partitionBy("qid").orderBy("distance", "text_id")
    return (once.withColumn("rank", F.row_number().over(w))
            .filter((F.col("rank") <= F.lit(max_k)) & (F.col("rank") <= F.col("k")))
            .select("qid", "text_id", "distance", F.col("rank").cast("int")))


def by_vector(points: DataFrame, group_cols: list[str], n: int) -> DataFrame:
    """Distinct vectors of ``points`` per group, each with up to ``n`` of its smallest ``text_ids``, ascending."""
    keys = [*group_cols, "hash", "embedding"]  # sorting compares hashes before it compares vectors
    place = F.dense_rank().over(Window.partitionBy(*keys).orderBy("text_id"))
    return (points.select(*group_cols, F.xxhash64("embedding").alias("hash"), "embedding", "text_id")
            .withColumn("place", place).filter(F.col("place") <= F.lit(n))
            .groupBy(*keys).agg(F.sort_array(F.collect_set("text_id")).alias("text_ids")))


def blocked_topk(queries: DataFrame, points: DataFrame, group_cols: list[str], metric: str = "l2",
                 exclude_self: bool = False, query_block: int = 65536,
                 point_block: int = 131072, n_queries: int | None = None, n_points: int | None = None,
                 merge: str | bool = "auto", min_tasks: int | None = None, decimals: int | None = None) -> DataFrame:
    """Top ``k`` points per query within matching ``group_cols``.

    ``queries``: group_cols + ``qid bigint, k int, embedding``; a qid may have
    several rows (scored by its best row).  ``points``: group_cols +
    ``text_id bigint, embedding``; a text_id may have several rows (scored by
    its best row), or distinct vectors as ``by_vector`` returns them for the largest
    ``k`` + 1.  Returns ``qid, text_id, distance, rank`` with rank 1..k by
    (distance, text_id), whatever the largest ``k``.  An optional int column ``tag`` on the queries is carried
    to the partial lists; ``merge=False`` returns those per-group lists
    (``qid, text_id, distance, rank, tag``) unmerged.  With ``decimals``, distances are
    rounded before they are compared.  A block holds at most ``BLOCK_BYTES`` of vectors,
    so long vectors make for blocks of fewer rows.
    """
    spark = queries.sparkSession
    ensure_importable(spark)
    # One small aggregate per side sizes the blocks; the largest k bounds the
    # windows that merge partial lists.
    q_stats = queries.agg(F.count("*").alias("n"), F.max("k").alias("k"),
                          F.max(F.size("embedding")).alias("dims")).first()
    if n_queries is None:
        n_queries = int(q_stats["n"])
    max_k = int(q_stats["k"] or 0)
    if "text_ids" in points.columns:
        vectors = points
    else:
        vectors = materialize(by_vector(points, group_cols, max_k + 1)) if n_queries else None
    if n_points is None:
        n_points = vectors.count() if n_queries else 0
    if n_queries == 0 or n_points == 0:
        empty = spark.createDataFrame([], OUT_SCHEMA)
        return empty if merge is False else empty.drop("tag", "k")
    # Fresh column identities, so a frame can be searched against itself.
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    if min_tasks is None:
        min_tasks = spark.sparkContext.defaultParallelism
    rows = rows_per_block(q_stats["dims"])
    nq, nv = block_counts(n_queries, n_points, min(query_block, rows), min(point_block, rows), min_tasks)
    q = (queries.withColumn("qb", F.pmod(F.xxhash64("qid"), F.lit(nq)).cast("int"))
         .withColumn("vb", F.explode(F.sequence(F.lit(0), F.lit(nv - 1)))))
    p = (vectors.withColumn("vb", F.pmod("hash", F.lit(nv)).cast("int"))
         .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1)))))
    keys = list(group_cols) + ["qb", "vb"]
    kernel = make_kernel(metric, exclude_self, decimals=decimals)
    qcols = ["qid", "k", "embedding"] + (["tag"] if "tag" in queries.columns else [])
    partial = (q.select(*keys, *qcols).groupBy(*keys)
               .cogroup(p.select(*keys, "text_ids", "embedding").groupBy(*keys))
               .applyInPandas(kernel, OUT_SCHEMA))
    if merge is False:
        return partial
    if nv == 1 and merge == "auto":
        return partial.drop("tag", "k")
    # A query's partial lists (one per point block, or per group when a
    # query belongs to several groups) are merged to one top k.
    return merge_partial(partial, max_k)
