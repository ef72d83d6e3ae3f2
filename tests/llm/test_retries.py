"""Test that results are unchanged when tasks fail midway and are retried, as on executor loss."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pairsift.llm import bpe, queries
from pairsift.llm.chat import format_conversations
from pairsift.llm.packing import pack_pieces
from pairsift.llm.quality import evaluate_quality
from pairsift.llm.simhash import group_near_duplicates
from pairsift.llm.substring_dedup import remove_repeated_passages
from pairsift.llm.suffix_dedup import remove_repeated_strings
from pairsift.llm.token_counts import count_section_tokens, add_prose_sections
from pairsift.llm.top_k import top_k_search
from pairsift.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import make_documents_df, overlapping_documents

TOKENS = [*(bytes([byte]) for byte in range(256)), b"rd", b" w"]
RANKS = {token: rank for rank, token in enumerate(TOKENS)}


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through, but fail each first task attempt on partition 0 after partial output."""

    def inject_failure(batches):
        context = TaskContext.get()
        for batch in batches:
            yield batch[:1]
            if context.partitionId() == context.attemptNumber() == 0:
                raise OSError("a failure made up for the test")
            if batch.num_rows > 1:
                yield batch[1:]

    return df.mapInArrow(inject_failure, df.schema)


def chat(docs: DataFrame) -> DataFrame:
    turns = docs.selectExpr(
        "pmod(doc_id, 5) AS conv_id", "doc_id AS turn", "'user' role", "text"
    )
    return format_conversations(turns, turns_per_part=4)


def top_k(docs: DataFrame) -> DataFrame:
    vectors = docs.selectExpr(
        "doc_id AS vec_id", "array(length(text) % 7, doc_id % 5) AS vector"
    )
    return top_k_search(vectors, vectors, k=3)


def toxicity(docs: DataFrame) -> DataFrame:
    labels = docs.selectExpr("doc_id", "int(length(text) > 400) AS toxic")
    return score_toxicity(docs, fit_toxicity(docs, labels)).selectExpr(
        "doc_id", "round(score, 6)"
    )


OPERATORS = {
    "bpe": lambda docs: bpe.encode(docs, RANKS),
    "chat": chat,
    "packing": lambda docs: pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    ),
    "passages": remove_repeated_passages,
    "quality": lambda docs: evaluate_quality(docs).drop("rejected_by"),
    "simhash": group_near_duplicates,
    "strings": lambda docs: remove_repeated_strings(docs, n_batches=2),
    "token_counts": lambda docs: count_section_tokens(add_prose_sections(docs), RANKS),
    "top_k": top_k,
    "toxicity": toxicity,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(spark, operator):
    docs = make_documents_df(spark, overlapping_documents(5, n_docs=30))
    expected = operator(docs).collect()
    retried = fail_first_attempt(operator(fail_first_attempt(docs))).collect()
    assert expected
    assert Counter(map(repr, retried)) == Counter(map(repr, expected))
