import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """The small documents table with odd rows: NULLs in any column, empty, blank and very long texts."""
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    extra = spark.createDataFrame(
        [(900001, "", "en", "src1", 0), (900002, " \t\n ", None, None, 3), (900003, None, None, "src2", None),
         (900004, "word " * 60000, "en", "src1", 300000), (900005, "x" * 200000, "en", "src3", 200000),
         (900006, "Ünïcode 🙂 ▁ text\n\n  end ", "de", "src3", 25)], docs.schema)
    return docs.union(extra).withColumns({"id": F.lit("clash"), "text_": F.lit(1)})


@pytest.fixture()
def table_folder(scratch):
    """Writes frames as the tables of a folder, as jobs read them."""
    def write(**tables):
        for name, frame in tables.items():
            frame.write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write
