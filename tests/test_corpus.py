"""Corpus preparation on small built rows, including nulls, blanks and repeats."""

from pyspark.sql import functions as F

from newslens.operators import corpus as C

ROWS = [  # headlines and labels made up for the test
    ("Shipping group lifts its dividend", "positive"),
    ("Shipping group lifts its dividend", "positive"),   # exact repeat
    ("Retailer warns on orders", "negative"),
    ("The board meets in March", "neutral"),
    ("   ", "neutral"),                                  # blank text is kept
    ("", " neutral"),                                    # empty text, padded label
    (None, "neutral"),
    ("Profit up", None),
    ("Profit down", "Neutral"),
]


def corpus_df(spark):
    return spark.createDataFrame(ROWS, "sentence string, sentiment string")


def test_clean_corpus_drops_only_nulls(spark):
    got = C.clean_corpus(corpus_df(spark)).collect()
    assert len(got) == 7
    assert ("", " neutral") in [tuple(r) for r in got]


def test_extract_headlines_keeps_blank_and_repeats(spark):
    got = [r.headline for r in C.extract_headlines(corpus_df(spark)).collect()]
    assert sorted(got) == sorted([s for s, _ in ROWS if s])


def test_split_is_independent_of_partitioning(spark):
    df = C.clean_corpus(corpus_df(spark))
    one = {(r.text, r.split) for r in C.split_train_test(df.coalesce(1)).collect()}
    many = {(r.text, r.split) for r in C.split_train_test(df.repartition(5)).collect()}
    assert one == many
    sides = {}
    for text, split in one:
        sides.setdefault(text, set()).add(split)
    assert all(len(v) == 1 for v in sides.values())


def test_split_fraction_is_near_a_fifth(spark, sf001):
    df = spark.read.parquet(f"{sf001}/headline_corpus.parquet")
    sizes = C.split_sizes(C.split_train_test(C.clean_corpus(df))).first()
    assert sizes.train + sizes.test == sizes.total
    assert 0.15 < sizes.test / sizes.total < 0.25


def test_class_weights_sum_to_rows(spark):
    df = C.clean_corpus(corpus_df(spark))
    w = C.class_weights(df).collect()
    assert abs(sum(r.weight * r["count"] for r in w) - df.count()) < 1e-9
    assert {r.label for r in w} == {"positive", "negative", "neutral", " neutral", "Neutral"}


def test_attach_weights_defaults_unknown_labels(spark):
    df = C.clean_corpus(corpus_df(spark))
    weights = spark.createDataFrame([("positive", 2.0)], "label string, weight double")
    got = {(r.label, r.weight) for r in C.attach_weights(df, weights).collect()}
    assert ("positive", 2.0) in got and ("negative", 1.0) in got
    total = C.attach_weights(df, C.class_weights(df)).agg(F.sum("weight")).first()[0]
    assert abs(total - df.count()) < 1e-9


def test_index_labels_breaks_ties_alphabetically(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "c"), ("d", "c"), ("e", None)],
                               "text string, label string")
    got = {r.label: r.label_index for r in C.index_labels(df).collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_shuffle_rows_is_a_seeded_permutation(spark):
    df = C.extract_headlines(corpus_df(spark))
    a = C.shuffle_rows(df, seed=42).collect()
    b = C.shuffle_rows(df.repartition(3), seed=42).collect()
    c = C.shuffle_rows(df, seed=7).collect()
    assert sorted(r.position for r in a) == list(range(df.count()))
    assert sorted((r.position, r.headline) for r in a) == sorted((r.position, r.headline) for r in b)
    assert sorted(r.headline for r in a) == sorted(r.headline for r in c)
    big = spark.range(500).select(F.col("id").cast("string").alias("headline"))
    p1 = [r.headline for r in C.shuffle_rows(big, 1).orderBy("position").collect()]
    p2 = [r.headline for r in C.shuffle_rows(big, 2).orderBy("position").collect()]
    assert p1 != p2 and sorted(p1) == sorted(p2)
