"""The ETL of a folder with many small files writes few."""

from __future__ import annotations

from pathlib import Path

from lakepipe.plans import etl


def test_many_small_files_become_few(spark, tmp_path):
    """400 made-up files with two lines each, of two types."""
    for n in range(400):
        folder = tmp_path / "source" / str(n % 7)
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{n}.json").write_text(f'{{"sku": {n}, "type": "A"}}\n{{"sku": {n}, "type": "B"}}')
    table = etl.run_folder_etl(spark, str(tmp_path / "source"), str(tmp_path / "table"))
    assert table.count() == 800 and table.select("sku").distinct().count() == 400
    assert len(list(Path(tmp_path, "table").rglob("*.parquet"))) <= 2 * spark.sparkContext.defaultParallelism
