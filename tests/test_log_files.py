"""Log files that are read in several splits keep the line numbers of the whole file."""

from pyspark.sql import functions as F

from tidewater.session import fresh_dir
from tidewater.streaming.jobs import drain, log_lines_from_files, start_log_ingest


def test_split_files_keep_their_line_numbers(spark, tmp_path):
    # Made-up lines of very different lengths, some empty, with both kinds of line break.
    texts = {
        "web_20250106.log": ["x" * (n * 37 % 400) + str(n) for n in range(3000)],
        "web_20250107.log": ["", "one", "", "two, three\r", ""],
        "web_20250108.log": ["long" * 5000, "short"],
        "web_20250109.log": [],
    }
    (tmp_path / "in").mkdir()
    for name, lines in texts.items():
        (tmp_path / "in" / name).write_bytes("".join(line + "\n" for line in lines).encode())
    root, split = fresh_dir(spark, "log-files-test"), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    spark.conf.set(split, "20000")
    try:
        lines = log_lines_from_files(spark, f"{tmp_path}/in", f"{tmp_path}/archive")
        places = lines.writeStream.option("checkpointLocation", f"{root}/places").trigger(availableNow=True)
        seen = []
        drain(places.foreachBatch(lambda batch, _: seen.extend(batch.groupBy("source_file").agg(F.count_distinct("block_start")).collect())).start())
        assert dict(map(tuple, seen))["web_20250106.log"] > 10
        drain(start_log_ingest(log_lines_from_files(spark, f"{tmp_path}/in", f"{tmp_path}/archive"), f"{root}/store", f"{root}/ingest"))
    finally:
        spark.conf.set(split, before)
    got = {(r.source_file, r.line_no): r.client_ip for r in spark.read.parquet(f"{root}/store").collect()}
    want = {(name, n): line.rstrip("\r").split(" ")[0] for name, lines in texts.items() for n, line in enumerate(lines, 1)}
    assert {k: v or "" for k, v in got.items()} == want
    drain(start_log_ingest(log_lines_from_files(spark, f"{tmp_path}/in", f"{tmp_path}/archive"), f"{root}/store", f"{root}/ingest"))
    assert spark.read.parquet(f"{root}/store").count() == len(want)
