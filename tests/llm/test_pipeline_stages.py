"""Each stage of the corpus pipeline on odd rows and on an empty table."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, words: int = 80) -> str:
    """Made-up prose in which no word comes again soon."""
    return " ".join(f"w{chr(97 + (seed * 7 + k) % 26)}{chr(97 + k % 25)}{seed}" for k in range(words))


def _rows():
    good = [(k, _text(k), "en", f"site{k % 2}", 500) for k in range(1, 9)]
    odd = [(9, None, None, None, None), (10, "", "en", "site0", 0), (None, _text(10), "en", None, 500),
           (11, _text(1), "en", "site1", 500),  # a copy of the first
           good[1]]  # a repeated row
    return good + odd


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_stage_takes_odd_rows_and_an_empty_table(spark, name, step):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    found = step(spark, docs, "")
    rows = found.collect()
    assert step(spark, docs.limit(0), "").collect() == []
    if name != "packing":
        assert found.columns == docs.columns
    if name == "line dedup":  # no line is boilerplate here
        assert sorted(str(r.doc_id) for r in rows) == sorted(str(r[0]) for r in _rows())
    if name == "near dedup":
        ids = [r.doc_id for r in rows]
        assert 11 not in ids and {1, 2, 3, 4, 5, 6, 7, 8, 9, 10, None} == set(ids) and ids.count(2) == 2
    if name == "packing":
        assert {r.doc_id for r in rows} == {r[0] for r in _rows()}
