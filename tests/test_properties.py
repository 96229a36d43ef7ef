"""Property-based checks on random text (generated, not real headlines)."""

import re

from hypothesis import HealthCheck, given, settings, strategies as st

from newslens.operators import corpus as C
from newslens.operators import features as FX

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
BATCH = st.lists(TEXT, min_size=1, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def brute_tokens(text):
    return [t for t in re.split(r"[^a-zA-Z0-9_]+", text.lower()) if len(t) >= 2]


@SETTINGS
@given(BATCH)
def test_tokens_follow_their_definition(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.tokens for r in FX.tokenize(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute_tokens(t)


@SETTINGS
@given(BATCH, st.integers(min_value=1, max_value=7))
def test_split_is_a_function_of_the_text(spark, texts, partitions):
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, label string")
    a = {(r.text, r.split) for r in C.split_train_test(df).collect()}
    b = {(r.text, r.split) for r in C.split_train_test(df.repartition(partitions)).collect()}
    assert a == b
    assert len({t for t, _ in a}) == len(set(texts))


@SETTINGS
@given(BATCH)
def test_positions_are_a_permutation(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "headline string")
    got = C.shuffle_rows(df, seed=11).collect()
    assert sorted(r.position for r in got) == list(range(len(texts)))
    assert sorted(r.headline for r in got) == sorted(texts)
