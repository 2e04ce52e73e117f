"""Question, retrieval and evaluation jobs against SQL stating their expected results."""

import pytest

from seriesops.plans import qa
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("screen_inputs", qa.screen_inputs, qa.SCREEN_INPUTS_SQL),
    ("screen_outputs", qa.screen_outputs, qa.SCREEN_OUTPUTS_SQL),
    ("route_tools", qa.route_tools, qa.ROUTE_TOOLS_SQL),
    ("client_question_load", qa.client_question_load, qa.CLIENT_QUESTION_LOAD_SQL),
    ("extract_numbers", qa.extract_numbers, qa.EXTRACT_NUMBERS_SQL),
    ("read_golden_set", qa.read_golden_set, qa.READ_GOLDEN_SET_SQL),
    ("keyword_hit_rate", qa.keyword_hit_rate, qa.KEYWORD_HIT_RATE_SQL),
    ("term_counts", qa.term_counts, qa.TERM_COUNTS_SQL),
    ("tfidf_index", qa.tfidf_index, qa.TFIDF_INDEX_SQL),
    ("cosine_scores", qa.cosine_scores, qa.COSINE_SCORES_SQL),
    ("retrieve_top_k", qa.retrieve_top_k, qa.RETRIEVE_TOP_K_SQL),
    ("retrieve_for_benchmark", qa.retrieve_for_benchmark, qa.RETRIEVE_FOR_BENCHMARK_SQL),
    ("answer_sources", qa.answer_sources, qa.ANSWER_SOURCES_SQL),
    ("golden_context_recall", qa.golden_context_recall, qa.GOLDEN_CONTEXT_RECALL_SQL),
    ("answer_blocking_documents", qa.answer_blocking_documents, qa.ANSWER_BLOCKING_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf, name, job, sql):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)
