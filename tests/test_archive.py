"""Test that archived documents are restored intact, with one file per document."""

from surgewatch.sources.archive import restore_documents
from surgewatch.sources.documents import read_documents
from tests.helpers import assert_same_rows, session_settings


def test_small_documents_share_directories_and_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    texts = [None, "", "two\r\nlines", "\N{SNOWMAN}", *map(str, range(3 * parallelism))]
    rows = [
        (number - 2, f"rules {number}.json", text) for number, text in enumerate(texts)
    ]
    documents = spark.createDataFrame(
        rows, "file_id bigint, file_name string, file_text string"
    )
    folder = restore_documents(documents, str(tmp_path / "rule files"))
    assert len(list(tmp_path.glob("rule files/shelf=*/**/*"))) == len(rows)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        restored = read_documents(spark, folder)
        assert restored.rdd.getNumPartitions() <= parallelism
        assert_same_rows(
            restored.drop("file_id"),
            [(name, f"{text or ''}\n") for _, name, text in rows],
        )
        assert [row.file_name for row in restored.orderBy("file_id").collect()] == [
            name for _, name, _ in rows
        ]
