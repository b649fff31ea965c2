import os

import pytest

_COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
            "score string, size string, key string, target string, row string, document string, "
            "spans string, _key string, _content string, _id string, position string, order string")
#: Values of the columns from ``score`` on.
EXTRA = tuple("abcdefghijkl")


@pytest.fixture()
def documents(spark, tmp_path):
    """Write made-up documents (id, text, lang, source) with columns whose names clash."""

    def write(rows, **tables):
        full = [(i, text, lang, source, len(text or ""), *EXTRA)
                for i, text, lang, source in rows]
        folder = str(tmp_path)
        frame = spark.createDataFrame(full, _COLUMNS)
        frame.write.mode("overwrite").parquet(os.path.join(folder, "documents.parquet"))
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
        return folder, spark.read.parquet(os.path.join(folder, "documents.parquet"))

    return write
