"""Page languages: other evidence decides where the text doesn't."""

import math
from collections import Counter

import pytest

from civicscore.llm.language import BUCKETS, page_languages, page_languages_of

SCHEMA = "page_id long, url string, html string"
EN = "the house and the garden were quiet that morning while she was reading "
DE = "das Haus und der Garten waren an diesem Morgen ruhig als sie gelesen hat "


def page(i, host, text, lang=None):
    return i, f"https://{host}/{i}", f"<html{f' lang={lang!r}' if lang else ''}><script>var the = 1</script><p>{text}</p></html>"


def test_text_markup_and_host_are_weighed(spark):
    docs = spark.createDataFrame([(EN * 20, "en"), (DE * 20, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    rows = [page(i, f"www.a{i % 3}.de", DE * 3, "de") for i in range(30)] + [page(100 + i, f"b{i % 3}.com", EN * 3, "en") for i in range(60)]
    rows += [page(200, "www.a1.de", ""), page(201, "new.de", "12"), page(202, "b1.com", ""), page(203, "b2.com", "", "de"), page(204, "www.a1.de", EN * 9, "de")]
    rows += [(300, None, None), (301, "no address", "<p>"), (302, "http://", "")]
    got = {r.page_id: r for r in page_languages_of(spark.createDataFrame(rows, SCHEMA), docs).collect()}
    assert len(got) == len(rows)
    assert all(r.lang == ("de" if i < 100 else "en") for i, r in got.items() if i < 200)
    # Page 203 declares German on a host of which twenty pages are English: the host outweighs it.
    assert [got[i].lang for i in (200, 201, 202, 203, 204)] == ["de", "de", "en", "en", "en"]
    assert all(got[i].lang == "en" and 0 < got[i].probability < 1 for i in (300, 301, 302))
    empty = spark.createDataFrame([], SCHEMA)
    assert page_languages_of(empty, docs).collect() == []
    assert page_languages_of(spark.createDataFrame(rows, SCHEMA), docs.limit(0)).where("lang is null").count() == len(rows)


def test_given_pages(spark, sf0001):
    rows = page_languages(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(sf0001 + "/pages.parquet").count()
    agree = [r.lang == r.declared for r in rows if r.declared]
    assert sum(agree) / len(agree) > 0.95


def test_probabilities_equal_a_plain_calculation(spark):
    """Text, markup and host fused page by page; the pages are made up."""
    docs = {"en": EN * 5, "de": DE * 5}
    rows = [(1, "www.a.de", "de", DE), (2, "www.a.de", "de", DE[:9]), (3, "b.a.de", "en", EN[:20]), (4, "b.a.de", "", "12"), (5, "c.com", "en", EN), (6, "c.com", "", DE[9:15]), (7, "d.com", "de", EN * 9), (8, "", "fr", "")]

    def trigrams(text):
        data = text.lower().encode()
        return [((data[k] << 16 | data[k + 1] << 8 | data[k + 2]) * 2654435761 % 2**32) >> 18 for k in range(len(data) - 2)]

    def share(values):
        return {k: v / sum(values.values()) for k, v in values.items()}

    def by_text(text):
        found = trigrams(f"  {text}  ")  # tags count as blanks
        logs = {}
        for lang, sample in docs.items():
            counts = Counter(trigrams(sample))
            total = sum(counts.values()) + BUCKETS / 2
            logs[lang] = sum(math.log((counts[t] + 0.5) / total) for t in found) * min(len(found), 300) / len(found) / 3
        top = max(logs.values())
        return share({lang: math.exp(v - top) for lang, v in logs.items()})

    texts = {i: by_text(text) for i, _, _, text in rows}
    own = {}
    for i, _, declared, _ in rows:
        given = lambda lang: (sum(texts[j][lang] for j, _, d, _ in rows if d == declared) + 0.1) / (sum(texts[j][lang] for j, _, d, _ in rows if d) + 1)
        own[i] = share({lang: texts[i][lang] * (given(lang) if declared else 1) for lang in docs})
    expected = {}
    for i, host, _, _ in rows:
        others = [j for j, *_ in rows if j != i]
        prior = {lang: (sum(own[j][lang] for j in others) + 0.1) / (len(others) + 0.2) for lang in docs}
        for labels in (1, 2, 9):
            near = [j for j, h, *_ in rows if j != i and h.split(".")[-labels:] == host.split(".")[-labels:]]
            prior = {lang: (sum(own[j][lang] for j in near) + 5 * prior[lang]) / (len(near) + 5) for lang in docs}
        posterior = share({lang: own[i][lang] * prior[lang] for lang in docs})
        best = max(posterior, key=posterior.get)
        expected[i] = (best, posterior[best])

    pages = [(i, f"https://{host}/" if host else "", f"<html{f' lang={lang}' if lang else ''}><p>{text}</p></html>") for i, host, lang, text in rows]
    labelled = spark.createDataFrame([(text, lang) for lang, text in docs.items()], "text string, lang string")
    for r in page_languages_of(spark.createDataFrame(pages, SCHEMA), labelled).collect():
        assert r.lang == expected[r.page_id][0]
        assert r.probability == pytest.approx(expected[r.page_id][1], rel=1e-9)
