"""Small tables of documents for the tests; all texts are made up."""

from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Null and repeated ids, null, empty and blank texts, other scripts, a repeated row.
ODD = [
    (1, "The quick brown fox jumps over the lazy dog. " * 5), (2, None), (3, ""), (4, " \n\t \n"), (None, "no id here"),
    (5, "ééé ñandú 漢字 🙂   x"), (6, "x"), (6, "same id, other text"), (7, "a row given twice"),
    (7, "a row given twice"), (8, "a" * 3000), (9, "=== !!! ###\n\n\n===\n"),
]


def documents(spark: SparkSession, rows):
    """Documents from (doc_id, text) pairs."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def saved(df, folder) -> str:
    """A folder that holds ``df`` as the table of documents."""
    df.write.parquet(f"{folder}/documents.parquet")
    return str(folder)
