from __future__ import annotations

from pyspark.sql import functions as F

from stridelake.llm.mixing import frame_order, in_mixed_order, mixed


def test_every_source_stays_within_one_block_of_its_share(spark):
    for shares in ([1], [5, 3, 2, 17], [1] * 9, [40, 1, 1, 7]):
        live = F.array(*[F.struct(F.lit(s).alias("share")) for s in shares])
        order = spark.range(1).select(frame_order(live).alias("order")).first().order
        placed = [0] * len(shares)
        for slot, one in enumerate(order, 1):
            placed[one.source] += 1
            assert all(abs(n - slot * s / sum(shares)) < 1 for n, s in zip(placed, shares))
        assert placed == shares


def test_all_documents_are_mixed_by_share_until_a_source_ends(spark, odd_documents, no_documents):
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("old").alias("mix_slot"),
                                   F.when(F.col("id") < 600, "big").when(F.col("id") < 800, "small").alias("source"))
    rows = mixed(docs, {"big": 3, "small": 2}, block_rows=10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(900))
    slots = {}
    for r in rows:
        slots.setdefault(r.mix_slot, set()).add(r.source)
    assert len(slots) == 90 and all(len(s) == 1 for s in slots.values())
    stream = [next(iter(slots[s])) for s in sorted(slots)]
    for n in range(1, 60):  # all three sources last at least ten frames of six slots
        for source, share in (("big", 3), ("small", 2), (None, 1)):
            assert abs(stream[:n].count(source) - n * share / 6) < 1
    ordered = in_mixed_order(odd_documents)
    assert ordered.count() == odd_documents.count()
    assert ordered.columns == [*odd_documents.columns, "mix_slot", "mix_place"]
    assert mixed(no_documents).count() == 0
