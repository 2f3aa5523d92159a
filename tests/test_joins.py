"""The skew-safe join equals a plain join whether the dimension is broadcast or split by hot keys."""

from __future__ import annotations

from featgrid.operators.joins import hot_keys, skew_safe_join, spread_narrow


def test_split_join_equals_plain_join(spark):
    facts = spark.createDataFrame([(7 if i % 3 else i, i) for i in range(3000)] + [(None, -1)], "k bigint, v bigint")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(0, 3000, 7)] + [(7, "hot")], "key bigint, name string")
    plain = facts.join(dim, facts.k == dim.key, "inner")
    split = skew_safe_join(facts, dim, "k", "key", broadcast_max_rows=0, hot_share=0.2)
    assert split.count() == plain.count()
    assert split.exceptAll(plain).count() == 0


def test_hot_keys_are_bounded_and_found(spark):
    facts = spark.createDataFrame([(1 if i % 2 else i, i) for i in range(20000)], "k bigint, v bigint")
    hot = hot_keys(facts, "k", fraction=0.2, share=0.1)
    assert hot == [1]


def test_spread_only_narrow_inputs(spark):
    narrow = spark.range(100).coalesce(1)
    assert spread_narrow(narrow, 8).rdd.getNumPartitions() == 8
    wide = spark.range(100).repartition(16)
    assert spread_narrow(wide, 8) is wide


def test_attach_features_keeps_every_id(spark):
    from featgrid.operators.joins import attach_features, distinct_entities

    facts = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 1.0), (None, 4.0)], "id bigint, v double")
    ids = distinct_entities(facts)
    block = facts.where("v > 1.5").groupBy("id").sum("v")
    got = sorted(attach_features(ids, block).collect(), key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in got] == [(1, 5.0), (2, None), (None, 4.0)]


def test_spread_leaves_many_split_inputs_alone(spark):
    many = spark.range(1000).repartition(40)
    assert spread_narrow(many, 400) is many


def test_matrix_is_the_same_through_the_split_join(spark, small_dir):
    from featgrid.operators.extractor import extract
    from featgrid.plans.offer_matrix import offer_spec
    from featgrid.sources import tables

    purchases = tables.purchases(spark, small_dir)
    history = tables.offer_history(spark, small_dir).select("shopperid", "offerdate")
    broadcast = skew_safe_join(purchases, history, "id", "shopperid")
    split = skew_safe_join(purchases, history, "id", "shopperid", broadcast_max_rows=0, hot_share=0.05)
    a, b = extract(broadcast, offer_spec()), extract(split, offer_spec())
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
