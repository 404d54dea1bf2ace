from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from signalcast.llm import queries
from tests.building import collect_sorted
from tests.llm.corpus import make_document_row, create_documents_df


def test_load_texts_repartitions_single_row_group_file_but_not_directory(
    spark, tmp_path
):
    parallelism = spark.sparkContext.defaultParallelism
    docs_df = create_documents_df(
        spark,
        [make_document_row(doc_id, "a text") for doc_id in range(3 * parallelism)],
    )
    pq.write_table(docs_df.toArrow(), tmp_path / "file.parquet")
    docs_df.write.parquet(f"{tmp_path}/folder.parquet")

    file_df, directory_df = (
        queries.load_texts(spark, str(tmp_path), table) for table in ("file", "folder")
    )
    assert collect_sorted(file_df) == collect_sorted(docs_df)
    assert (
        collect_sorted(file_df.groupBy(F.spark_partition_id()).count(), "count")
        == [(3,)] * parallelism
    )
    assert directory_df.sameSemantics(queries.load(spark, str(tmp_path), "folder"))
