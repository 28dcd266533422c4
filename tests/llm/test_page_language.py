import numpy as np
import pytest

from sparkworks.llm.page_language import HIDDEN, SMOOTHING, _text_evidence, declared_language, languages_of_pages, page_languages, trigram_table


def test_pages_agree_with_their_path(spark, small_dir):
    """The addresses of the test pages name their language, which the operator doesn't read."""
    rows = languages_of_pages(spark, small_dir).join(spark.read.parquet(f"{small_dir}/pages.parquet").dropDuplicates(["page_id"]).select("page_id", "url"), "page_id")
    told = [(r.lang, part) for r in rows.collect() for part in (r.url or "").split("/") if part in ("en", "fr", "de", "es")]
    assert len(told) > 20 and sum(a == b for a, b in told) >= 0.95 * len(told)
    assert rows.count() == spark.read.parquet(f"{small_dir}/pages.parquet").count()


@pytest.fixture(scope="module")
def made(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "de"), ("x", None)], "text string, lang string")
    page = lambda i, host, text, lang="": (i, host and f"https://{host}/a", f"<html {lang}><script>the the the</script><p>{text}</p>", "x")
    rows = [page(i, "a.site.fr", "le chat et le chien") for i in range(20)] + [page(i, "b.org", "the cat and the dog") for i in range(20, 60)]
    rows += [page(60, "a.site.fr", ""), page(61, "new.site.fr", ""), page(62, None, "the cat"), page(63, "b.org", "", 'lang="fr-CA"'), (64, "no address", None, None), (None, None, None, None), (0, "https://a.site.fr", "", "x")]
    rows += [page(i, "c.net", "le chien et le chat", "lang=fr") for i in range(70, 90)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string"), docs


def test_surroundings_decide_without_text(made):
    pages, docs = made
    rows = page_languages(pages, docs).collect()
    assert len(rows) == pages.count()
    got = {r.page_id: r for r in rows if r.page_id != 0}
    assert [got[i].lang for i in (1, 30, 60, 61, 62)] == ["fr", "en", "fr", "fr", "en"]
    assert got[63].declared == "fr" and got[1].probability > got[61].probability > 0.5
    assert all(0 < r.probability <= 1 for r in rows)


def test_probabilities_match_plain_python(made):
    """Priors come from all other pages."""
    pages, docs = made
    rows = [((r.url or "").partition("://")[2].split("/")[0], r.declared, np.array(r.likelihood)) for r in _text_evidence(pages, *trigram_table(docs)).collect()]
    total, want = sum(r[2] for r in rows), []
    for i, (host, declared, likelihood) in enumerate(rows):
        others = rows[:i] + rows[i + 1:]
        prior = sum(r[2] for r in others) + 1
        prior = prior / prior.sum()
        for parts in (1, 2, 9):
            same = [r[2] for r in others if r[0].split(".")[-parts:] == host.split(".")[-parts:]]
            prior = (sum(same) + SMOOTHING * prior) / (len(same) + SMOOTHING)
        fused = (likelihood + 1e-9) * prior * (sum(r[2] for r in rows if r[1] == declared) + 0.5) / (total + 1)
        want.append((host, fused.max() / fused.sum()))
    got = [(r.host, r.probability) for r in page_languages(pages, docs).collect()]
    assert [h for h, _ in sorted(got)] == [h for h, _ in sorted(want)]
    assert np.allclose([p for _, p in sorted(got)], [p for _, p in sorted(want)])


def test_empty_tables(made):
    pages, docs = made
    assert page_languages(pages.limit(0), docs).collect() == []
    assert {r.lang for r in page_languages(pages, docs.limit(0)).collect()} == {None}


@pytest.mark.parametrize("piece", ["<script>", "<!--", "<", "<html ", "<style </style ", "<a"])
def test_markup_that_is_never_closed_takes_linear_time(piece):
    page = piece * (2_000_000 // len(piece))
    assert len(HIDDEN.sub(" ", page)) <= len(page) and declared_language(page) is None


def test_visible_text():
    page = "<!-- a --><p class=x>b<br/>5 < 6</p><style>c</style><SCRIPT>d</script >e<!-- f"
    assert HIDDEN.sub(" ", page).split() == ["b", "5", "<", "6", "e"]
    assert declared_language("<!doctype html>\n<HTML class='a' lang = 'De-at'><p lang=fr>") == "de"
