"""Publishing builds through a pointer file, and small-file helpers."""

from tabforge.sources.store import new_attempt, path_exists, publish, published, read_text, write_text


def test_publish_and_resolve(spark, tmp_path):
    base = str(tmp_path / "builds")
    assert published(spark, base) is None
    a, b = new_attempt(base), new_attempt(base)
    assert a != b and a.startswith(base + "/attempt-")
    spark.createDataFrame([(1,)], "x int").write.parquet(a)
    publish(spark, base, a)
    assert published(spark, base) == a
    spark.createDataFrame([(2,)], "x int").write.parquet(b)
    publish(spark, base, b)
    assert published(spark, base) == b
    assert path_exists(spark, a)  # an earlier build stays readable
    assert spark.read.parquet(published(spark, base)).first()["x"] == 2


def test_hidden_and_empty_files(spark, tmp_path):
    hidden = str(tmp_path / "_marker")
    write_text(spark, hidden, "one\ntwo")
    assert read_text(spark, hidden) == "one\ntwo"
    base = str(tmp_path / "empty")
    write_text(spark, base + "/published.txt", "")
    assert published(spark, base) is None
