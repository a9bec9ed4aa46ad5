import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    reference_token_count,
    generate_words,
    replace_words,
    table,
)

# The last two document columns collide with column names produced by the pipeline stages.
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, "
    "score string, kept string",
    "benchmark": "item_id long, text string",
}


def write_corpus(data_dir, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        row_dicts = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, output
):
    clean_texts = {n: " ".join(generate_words(n, 200)) for n in range(30)} | {
        30: " ".join(generate_words(30, 20_000))
    }
    benchmark_text = " ".join(generate_words("item", 20))
    dirty_texts = {
        100: None,
        101: "12 34",
        102: " ".join(replace_words(generate_words(1, 200), [50])),
        103: " ".join(generate_words(103, 90)) + " " + benchmark_text,
        # Synthetic email address.
        104: " ".join(generate_words(104, 90)) + " kim@mail.example.org",
    }
    rows = [
        (n, text, "ba", None, len(text or ""))
        for n, text in (clean_texts | dirty_texts).items()
    ]
    rows += [
        rows[0],
        (None, clean_texts[2] + " ba", "ba"),
        (105, "这是一种没有学过的语言", None),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    packing_plan_df = corpus_pipeline.run(spark, data_dir, output)

    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {tuple(stage_df.columns) for stage_df in stage_dfs} == {
        ("doc_id", "text", "lang", "source", "n_chars", "score", "kept")
    }
    remaining_ids = [
        sorted(collect_by_id(stage_df.where("doc_id >= 100"))) for stage_df in stage_dfs
    ]
    assert remaining_ids == [[102, 103, 104], [103, 104], [104], [104]]
    final_rows = collect_by_id(stage_dfs[-1])
    assert {n: row["text"] for n, row in final_rows.items() if n != 104} == clean_texts
    assert final_rows[104]["text"].endswith(" [EMAIL]")
    assert all(row["n_chars"] == len(row["text"]) for row in final_rows.values())
    packed_token_counts = dict(
        packing_plan_df.groupBy("doc_id").sum("n_tokens").collect()
    )
    assert packed_token_counts == {
        n: reference_token_count(row["text"]) for n, row in final_rows.items()
    }


def test_language_filter_keeps_documents_tied_between_known_languages(spark):
    text = " ".join(generate_words(1, 200))
    rows = [(n, text, lang) for n, lang in enumerate(["ba", "ko", "mi"])]
    rows += [(3, "这是一种没有学过的语言", None), (4, "12 34", None), (5, None, None)]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    assert sorted(
        collect_by_id(corpus_pipeline.keep_known_languages(spark, docs_df, ""))
    ) == [0, 1, 2]


def test_all_stages_tolerate_invalid_utf8(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, benchmark=[(1, " ".join(generate_words("item", 20)))]
    )
    # Deliberately corrupt the text with invalid UTF-8 bytes.
    corrupt_text = concat(
        lit(" ".join(generate_words(1, 200))), lit(b" \xff\xc3 1").cast("string")
    )
    docs_df = (
        spark.range(1)
        .toDF("doc_id")
        .withColumns({"text": corrupt_text, "lang": lit("ba")})
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, data_dir).count() == 1


def test_empty_corpus_returns_empty_packing_plan(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[], benchmark=[])
    ).isEmpty()
