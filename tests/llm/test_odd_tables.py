"""Every text job and the corpus pipeline on empty tables, null rows and columns whose names the operators use themselves."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retailscope.llm import jobs
from tests.llm._rows import documents, with_odd_rows

JOBS = [
    jobs.equal_byte_shards, jobs.shared_lines, jobs.benchmark_contamination, jobs.document_languages, jobs.document_quality,
    jobs.repeated_passages, jobs.source_mix, jobs.page_archives, jobs.near_duplicates_by_simhash, jobs.document_likelihoods,
]

CLASHING = (
    "ambiguous at begin block bytes component_id copies count d fingerprint first found group hash id item_id item_ids kept key "
    "label last length line lines m n n_hit n_removed n_words offset pos rank row score shard slot source_size start taken target "
    "text_hash to token value w weight window word"
).split()


def _write(folder, docs):
    """The three text tables in a folder, all with the texts of ``docs``."""
    docs = docs.withColumns({name: F.lit("x") for name in CLASHING if name not in docs.columns})
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("CAST(doc_id AS string) AS item_id", "text").where("doc_id % 20 = 0").write.parquet(f"{folder}/benchmark.parquet")
    docs.drop("item_id").selectExpr("doc_id AS page_id", "'http://example.org/' AS url", "text AS html", "count", "size", "row").write.parquet(f"{folder}/pages.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    docs = documents(spark)
    made = {
        "odd": with_odd_rows(spark),
        "empty": docs.where("doc_id < 0"),
        "null": docs.select(*[F.lit(None).cast(kind).alias(name) for name, kind in docs.dtypes]).limit(3),
    }
    return {name: (_write(tmp_path_factory.mktemp(name), df), df.count()) for name, df in made.items()}


@pytest.mark.parametrize("table", ["odd", "empty", "null"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_row_gives_one_row(spark, folders, job, table):
    folder, rows = folders[table]
    assert len(job(spark, folder).collect()) == rows


@pytest.mark.parametrize("table", ["odd", "empty", "null"])
def test_pipeline_runs(spark, folders, table):
    folder, rows = folders[table]
    found = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "shard", "slot"} <= set(found.columns)
    assert (found.count() > 0) == (table == "odd")
