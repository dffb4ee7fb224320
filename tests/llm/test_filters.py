import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalog_search.llm.jobs import page_labels
from catalog_search.llm.line_dedup import remove_shared_lines
from catalog_search.llm.mixing import mix
from catalog_search.llm.quality_rules import judge, keep_good
from catalog_search.llm.token_counts import PrefixScores, zipf_scores
from catalog_search.llm.url_filter import judge_urls, merged_branches

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def _counts(text):
    w = [x for x in SPACES.split(text or "") if x]
    windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if SPACES.sub("", x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_rule_statistics_match_a_plain_count(spark):
    texts = [None, "", " \n ", "a", "a b c a b c", "a a a a a", " x\n\nx\n x\n|# é\u00a0b", "the cat and the dog\n" * 40,
             " ".join(f"the w{i} of" for i in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in judge(docs).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(text), repr(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert {r.doc_id for r in keep_good(docs).collect()} == {k for k, r in rows.items() if r.kept}
    assert judge(docs.limit(0)).count() == 0


def test_lines_on_many_sites_stay_in_one_document(spark):
    rows = [(k, f"own {k}\nSubscribe now\n\nown {k} end", f"site{k}" if k else None) for k in range(4)]
    rows += [(10, "own 10\nrare line", "a"), (11, "rare line", "b"), (12, None, "c"), (13, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r.doc_id: r for r in remove_shared_lines(docs, min_sites=3).collect()}
    assert out[0].text == rows[0][1] and out[10].text == rows[4][1] and out[11].text == "rare line"
    for k in (1, 2, 3):
        assert out[k].text == f"own {k}\n\nown {k} end" and out[k].n_removed == 1
    assert out[12].text is None and out[13].text == ""


def test_mix_meets_targets_and_repeats(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.repeat(F.lit(" x"), (F.col("id") % 40).cast("int"))).alias("text"),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"))
    rows = mix(docs).collect()
    total = sum(r["size"] for r in rows)
    by = {s: [r for r in rows if r.source == s] for s in ("a", "b", None)}
    # "a" would get half of 1.5 times all words but stops at twice its own; the others share the rest 1 : 2.
    full = 2 * sum(r["size"] for r in by["a"])
    want = {"a": full, "b": (1.5 * total - full) / 3, None: (1.5 * total - full) * 2 / 3}
    for s, found in by.items():
        target, size = found[0].target, found[0].source_size
        assert size == sum(r["size"] for r in found)
        assert abs(target - want[s]) < 1e-6 * total
        assert abs(sum(r.taken for r in found) - target) <= 40
        assert all(r.taken <= 2 * r["size"] for r in found)
    assert sorted(map(tuple, mix(docs.repartition(7)).select("doc_id", "taken").collect())) == sorted((r.doc_id, r.taken) for r in rows)


def test_url_rules_and_templates(spark):
    urls = ["https://www.EXAMPLE.com/en/1?x", "http://example.com/en/a", "http://sub.example.com/de", None, "no scheme",
            "ftp://a.net/es/x#y", "http://notcom/x", "x://b.org?q=://c.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages = pages.union(spark.range(100, 140).selectExpr("id", "concat('http://spam.org/bad/', id)"))
    labels = spark.range(100, 140).selectExpr("id page_id", "false good")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    out = {r.page_id: r for r in judge_urls(pages, labels, rules).collect()}
    assert [(out[k].host, out[k].path, out[k].rule) for k in range(8)] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("example.com", "/en/a", "example.com/en/"),
        ("sub.example.com", "/de", "com/"), ("", "", None), ("", "", None), ("a.net", "/es/x", "net/es/"),
        ("notcom", "/x", None), ("b.org", "", None)]
    assert out[0].verdict == "allow" and out[1].verdict == out[5].verdict == out[120].verdict == "block"


def test_url_tree_reaches_any_depth(spark):
    rows = [(f"http://a.org/x/y/z/u/{'bad' if k % 2 else 'fine'}/p{k}", k % 2 == 0) for k in range(200)]
    name = lambda k: "".join(chr(97 + int(c)) for c in str(k))
    rows += [(f"http://b.org/{name(k)}/{name(k + 7)}", k % 9 > 0) for k in range(200)]
    pages = spark.createDataFrame([(k, u, g) for k, (u, g) in enumerate(rows)], "page_id long, url string, good boolean")
    out = {r.page_id: r for r in judge_urls(pages, pages.select("page_id", "good"), {}).collect()}
    assert [out[k].verdict for k in range(200)] == ["allow", "block"] * 100
    assert {out[k].template for k in range(200, 400)} == {"*/*"}


def test_similar_branches_merge():
    found = merged_branches({"a/b": (40, 37), "a/c": (2, 2), "a/d": (40, 2), "e": (50, 47), "f": (0, 0)})
    assert found == {"a/b": (92, 86), "a/c": (92, 86), "a/d": (40, 2), "e": (92, 86), "f": (92, 86)}


def test_pages_take_the_label_of_the_document_in_their_path(spark):
    pages = spark.createDataFrame([(0, "http://a.org/en/7?x=1"), (7, "http://a.org/en/0"), (8, "http://a.org/en/x"), (9, None)],
                                  "page_id long, url string")
    labels = spark.createDataFrame([(0, True), (7, False), (8, True)], "doc_id long, good boolean")
    assert {tuple(r) for r in page_labels(pages, labels).collect()} == {(0, False), (7, True)}


def test_token_counts_match_all_segmentations():
    scores = zipf_scores(["▁", "a", "b", "ab", "▁a", "ba", "aba", "▁ab"])
    trie = PrefixScores(scores)

    def best(text):
        if not text:
            return 0.0, 0
        options = [(scores[text[:n]] + best(text[n:])[0], best(text[n:])[1] - 1) for n in range(1, 5) if text[:n] in scores]
        if text[0] not in scores:
            n = len(text[0].encode())
            options.append((trie.byte * n + best(text[n and 1:])[0], best(text[1:])[1] - n))
        return max(options)

    for word in ("a", "ab", "abab", "babaab", "aéb", "bbbb", "abaabab"):
        assert trie.count(word.encode()) == -best("▁" + word)[1], word


@pytest.mark.parametrize("draw", [lambda k, i: "a", lambda k, i: f"{'abcdefgh'[k % 8]}{'ijklmnop'[k // 8]}{'qrst'[i % 4]}"])
def test_url_tree_of_very_deep_paths(spark, draw):
    """Paths as a crawler trap makes them, of up to 500 segments."""
    urls = ["https://trap.org/" + "/".join(draw(k, i) for i in range(500 - k)) for k in range(64)]
    pages = spark.createDataFrame([(k, u, k % 2 == 0) for k, u in enumerate(urls)], "page_id long, url string, good boolean")
    out = judge_urls(pages, pages.select("page_id", "good"), {}).collect()
    assert len(out) == 64 and {r.verdict for r in out} <= {"allow", "block"}
    assert all(r.template.startswith("a/a") or r.template == "*/" * 8 + "**" for r in out)


def test_titles_below_names_are_variable(spark):
    word = lambda n: "".join(chr(97 + int(d)) for d in f"{n:04d}")
    urls = [f"https://blog.org/{word(n // 3)}/{word(n)}/about" for n in range(300)] + ["https://blog.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = judge_urls(pages, pages.selectExpr("page_id", "true AS good"), {}).collect()
    assert {r.template for r in out} == {"*/*/about", ""}


def test_prose_in_other_languages_is_kept(spark):
    """Made-up sentences in Azerbaijani and Russian, and English words without any function word."""
    az = "Bu cədvəl bankın müştəriləri haqqında əsas məlumatları saxlayır və hər gün yenilənir. Filiallar üzrə kredit müqavilələri burada göstərilir. "
    az += "Ödəniş tarixi, faiz dərəcəsi, qalıq məbləğ ayrıca sütunlarda verilib. Hesabat hazırlayan işçilər köhnə sətirləri silməməlidir, çünki onlar arxiv üçün lazımdır. "
    az += "Yeni filial açılanda onun kodu siyahıya əlavə olunur. Səhv tapan şəxs texniki dəstəyə yazmalı, düzəlişi gözləməlidir."
    ru = "Эта таблица хранит основные сведения о клиентах банка и обновляется каждый день. Здесь показаны кредитные договоры по всем филиалам. "
    ru += "Дата платежа, процентная ставка и остаток долга даны в отдельных столбцах. Сотрудники не должны удалять старые строки, потому что они нужны для архива. "
    ru += "Когда открывается новый филиал, его код добавляют в список. Кто нашёл ошибку, пишет в поддержку и ждёт исправления."
    stuffed = " ".join(f"cheap{i} watches{i} buy{i}" for i in range(30))
    docs = spark.createDataFrame(list(enumerate([az, ru, stuffed])), "doc_id long, text string")
    assert [(r.kept, r.failed_rules) for r in judge(docs).orderBy("doc_id").collect()] == [
        (True, []), (True, []), (False, ["stop_word_share"])]
