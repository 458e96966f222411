import os
import struct
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import sampling
from tessera.sources import files, sinks
from tessera.sources.tables import read_table


def test_csv_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="csv-") + "/t"
    acc = read_table(spark, sf001, "accounts").select("account_id", "state_code", "total_day_mins", "churn")
    sinks.write_csv(acc, out, single_file=True)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    back = files.scan_csv(spark, out, "account_id bigint, state_code string, total_day_mins double, churn string",
                          header=True)
    assert back.exceptAll(acc).count() == 0 and acc.exceptAll(back).count() == 0


def test_price_files_round_trip(spark, sf001):
    root = tempfile.mkdtemp(prefix="prices-")
    bars = read_table(spark, sf001, "bars")
    symbols = [r[0] for r in bars.select("symbol").distinct().limit(3).collect()]
    for s in symbols:
        part = bars.where(F.col("symbol") == s).drop("symbol").toPandas()
        part.to_csv(os.path.join(root, f"{s}.csv"), index=False)
    back = files.scan_price_files(spark, root + "/*.csv")
    expect = bars.where(F.col("symbol").isin(symbols))
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0


def test_vcf_scan(spark):
    # Made-up VCF text for the test.
    text = "\n".join([
        "##fileformat=VCFv4.1",
        "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1\tS2",
        "1\t100\t.\tA\tG\t.\t.\t.\tGT\t0|1\t1/1",
        "X\t200\t.\tAT\tA\t.\t.\t.\tGT:DP\t./.:3\t0|2:5",
    ])
    path = tempfile.mkdtemp(prefix="vcf-") + "/calls.vcf"
    with open(path, "w") as fh:
        fh.write(text + "\n")
    rows = {(r["sample_id"], r["contig"]): r for r in files.scan_genotypes(spark, path).collect()}
    assert rows[("S1", "1")]["alleles"] == ["REF", "ALT"] and rows[("S2", "1")]["alleles"] == ["ALT", "ALT"]
    assert rows[("S1", "X")]["alleles"] == ["NO_CALL", "NO_CALL"] and rows[("S2", "X")]["alleles"] == ["REF", "OTHER_ALT"]
    assert rows[("S1", "X")]["end_pos"] == 202


def test_hash_split_is_disjoint_and_partition_free(spark, sf001):
    r = read_table(spark, sf001, "ratings").select("user_id", "item_id").distinct()
    a = sampling.split_by_hash(r, [0.6, 0.2, 0.2], 42, "user_id", "item_id")
    b = sampling.split_by_hash(r.repartition(7), [0.6, 0.2, 0.2], 42, "user_id", "item_id")
    assert a.exceptAll(b).count() == 0
    shares = {row["part"]: row["count"] for row in a.groupBy("part").count().collect()}
    n = sum(shares.values())
    assert set(shares) == {0, 1, 2} and abs(shares[0] / n - 0.6) < 0.03


def test_join_by_position(spark):
    a = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b")], "key string, t int, x string")
    b = spark.createDataFrame([("k", 20, 2.0), ("k", 10, 1.0), ("k", 30, 3.0)], "key string, u int, y double")
    rows = sampling.join_by_position(a, b, ["key"], ["t"], ["u"], drop_last=1).orderBy("_pos").collect()
    assert [(r["x"], r["y"]) for r in rows] == [("a", 1.0), ("b", 2.0)]


def test_z_score_vector_score_and_label_sets(spark):
    df = spark.createDataFrame([(1.0, [1.0, 2.0], "3 1 3"), (2.0, [0.5, 0.5], ""), (3.0, [0.0, 1.0], " 0 ")],
                               "x double, v array<double>, labels string")
    z = {r["x"]: r["x_z"] for r in sampling.z_score(df, ["x"]).collect()}
    assert z == {1.0: -1.0, 2.0: 0.0, 3.0: 1.0}
    ids, targets = sampling.label_sets("labels", 4)
    got = df.select(sampling.vector_score("v", [2.0, 1.0]).alias("s"), ids.alias("ids"), targets.alias("t")).collect()
    assert [r["s"] for r in got] == [4.0, 1.5, 1.0]
    assert [r["ids"] for r in got] == [[1, 3], [], [0]]
    assert [r["t"] for r in got] == [[0, 1, 0, 1], [0, 0, 0, 0], [1, 0, 0, 0]]


def test_arithmetic_on_arrays(spark):
    df = spark.createDataFrame([([1, 2, 3], [4, 0], ["1", "x", None]), (None, [1], [])], "a array<int>, b array<int>, c array<string>")
    got = df.select(sampling.array_sum("a", "b"), sampling.array_ratio("a", "b"), sampling.array_cast("c", "int")).collect()
    assert [list(r) for r in got] == [[[5, 2, None], [0.25, None, None], [1, None, None]], [None, None, []]]


def test_sample_and_order_by_hash_do_not_depend_on_partitions(spark):
    df = spark.range(4000)
    kept = sampling.sample_by_hash(df, 0.3, 5, "id")
    assert abs(kept.count() - 1200) < 120 and kept.exceptAll(sampling.sample_by_hash(df.repartition(9), 0.3, 5, "id")).count() == 0
    order = [r["id"] for r in sampling.shuffle_order(df, 5, "id").collect()]
    assert order == [r["id"] for r in sampling.shuffle_order(df.repartition(9), 5, "id").collect()]
    assert sorted(order) == list(range(4000)) != order


def test_text_fields_vectors_and_whole_documents(spark, tmp_path):
    (tmp_path / "fields.txt").write_text("7::4.5::note\nx::1\n")
    rows = files.scan_text_fields(spark, str(tmp_path / "fields.txt"), "::", {"id": (0, "bigint"), "note": (2, "string"), "score": (1, "double")})
    assert [tuple(r) for r in rows.collect()] == [(7, "note", 4.5), (None, None, 1.0)]
    (tmp_path / "vectors.txt").write_text("1 1:0.5 3:2\n0 2:1\n")
    vectors = files.scan_libsvm(spark, str(tmp_path / "vectors.txt"), 3).collect()
    assert [(r["label"], r["features"].toArray().tolist()) for r in vectors] == [(1.0, [0.5, 0.0, 2.0]), (0.0, [0.0, 1.0, 0.0])]
    (tmp_path / "texts").mkdir()
    for name, body in (("a.txt", "one\ntwo\n"), ("b.txt", "drei")):
        (tmp_path / "texts" / name).write_text(body)
    assert {r["file_name"].rsplit("/", 1)[1]: r["body"] for r in files.scan_documents(spark, str(tmp_path / "texts")).collect()} == {"a.txt": "one\ntwo\n", "b.txt": "drei"}


def test_images_are_numbered_by_their_names(spark, tmp_path):
    header = struct.pack("<2sIHHIIiiHHIIiiII", b"BM", 62, 0, 0, 54, 40, 2, 1, 1, 24, 0, 8, 0, 0, 0, 0)
    (tmp_path / "photo12.bmp").write_bytes(header + bytes([1, 2, 3, 4, 5, 6, 0, 0]))  # two pixels
    (tmp_path / "photo13.bmp").write_bytes(b"no image")
    found = files.scan_images(spark, str(tmp_path)).collect()
    assert [(r["photo_id"], r["image"]["width"], bytes(r["image"]["data"])) for r in found] == [(12, 2, bytes([1, 2, 3, 4, 5, 6]))]
