"""Questions answered from files on disk, through the command line."""

from __future__ import annotations

from pathlib import Path

from tests.helpers import bag
from thermograph.__main__ import main


def test_both_modes_from_a_folder_of_tsv_files(spark, scratch):
    files = Path(scratch, "files")
    files.mkdir()
    (files / "good.tsv").write_text("1\t2000\t5.0\t1\r\n\n2\t2000\t7.0\t0.5\n")
    (files / "bad.tsv").write_text("3\t2000\t9.0\t0.95\nheader\n")
    (files / "blank.tsv").write_text("\n \n")
    main(["tsv-report", "--files", str(files), "--out", f"{scratch}/out"])
    assert bag(spark.read.parquet(f"{scratch}/out/answers")) == bag([
        ("permissive", "mean", 2000, None, 7.0), ("permissive", "hottest", 2000, 3, 9.0),
        ("permissive", "coldest", 2000, 1, 5.0), ("permissive", "hottest_trusted", 2000, 3, 9.0),
        ("strict", "mean", 2000, None, 5.0), ("strict", "hottest", 2000, 2, 7.0),
        ("strict", "coldest", 2000, 1, 5.0), ("strict", "hottest_trusted", 2000, 1, 5.0)])
    verdicts = spark.read.parquet(f"{scratch}/out/file_report").collect()
    assert {(Path(r.file_name).stem, r.accepted, r.rows) for r in verdicts} == {("good", True, 2), ("bad", False, 2), ("blank", True, 0)}
