"""Jobs over questions, the knowledge base and evaluation items: screening, retrieval, answers, evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.functions.text import has_blocked_pattern, numbers
from seriesops.functions.timecols import utc_date
from seriesops.operators import answers, mentions, retrieval, risk
from seriesops.plans import models
from seriesops.plans.tables import path
from seriesops.session import run_dir
from seriesops.sources import bars as bars_src
from seriesops.sources import documents, knowledge, versioned


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.read_questions(spark, path(data_dir, "questions"))


def kb_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.read_kb_docs(spark, path(data_dir, "kb_docs"))


def kb_index(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(postings, vocabulary)`` of the knowledge base. A search reads both several times, so terms are counted once and stored."""
    folder = run_dir(spark, "term_counts")
    term_counts(spark, data_dir).write.parquet(folder)
    return retrieval.weigh_terms(spark.read.parquet(folder), kb_docs(spark, data_dir).agg(F.count_distinct("doc_id")).scalar())


def screen_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.screen_inputs(questions(spark, data_dir)).select("question_id", "accepted", "reject_reason")


def screen_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return kb_docs(spark, data_dir).select("doc_id", has_blocked_pattern(F.col("content")).alias("blocked"))


def route_tools(spark: SparkSession, data_dir: str, tools: Sequence[answers.Tool] | None = None) -> DataFrame:
    tools = list(tools) if tools is not None else answers.default_tools()
    accepted = answers.screen_inputs(questions(spark, data_dir)).where(F.col("accepted"))
    return accepted.select("question_id", answers.route_tools(F.col("question"), tools).alias("tools_used"))


def extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    q = questions(spark, data_dir)
    return q.select("question_id", F.posexplode(numbers(F.col("question"))).alias("pos", "value")).select(
        "question_id", F.col("pos").cast("int"), "value"
    )


def text_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    n, vol, mdd = answers.risk_figures(numbers(F.col("question")))
    return questions(spark, data_dir).select(
        "question_id", (n >= 2).alias("enough"), n.cast("int").alias("n_values"),
        vol.alias("volatility"), mdd.alias("max_drawdown"),
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = kb_docs(spark, data_dir)
    return retrieval.term_counts(docs, "doc_id", retrieval.document_text(F.col("title"), F.col("content")))


def tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, _ = kb_index(spark, data_dir)
    return postings.select("doc_id", "term", "df", "idf", "weight")


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, vocab = kb_index(spark, data_dir)
    return retrieval.cosine_scores(questions(spark, data_dir), postings, vocab, "question_id", F.col("question"))


def retrieve_top_k(spark: SparkSession, data_dir: str, k: int = retrieval.DEFAULT_TOP_K) -> DataFrame:
    postings, vocab = kb_index(spark, data_dir)
    return retrieval.best_documents(questions(spark, data_dir), postings, vocab, "question_id", F.col("question"), k)


def _hits_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.hits_summary(questions(spark, data_dir), retrieve_top_k(spark, data_dir), kb_docs(spark, data_dir),
                                  "question_id")


def format_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hits_summary(spark, data_dir).select("question_id", "n_hits", "context")


def answer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hits_summary(spark, data_dir).select("question_id", "sources")


def retrieve_for_benchmark(spark: SparkSession, data_dir: str, k: int = retrieval.DEFAULT_TOP_K) -> DataFrame:
    postings, vocab = kb_index(spark, data_dir)
    bench = spark.read.parquet(path(data_dir, "benchmark")).select("item_id", "text")
    return retrieval.best_documents(bench, postings, vocab, "item_id", F.col("text"), k).select("item_id", "rank", "doc_id", "score")


def changed_hits(questions: DataFrame, index_dir: str, old: int, new: int, k: int = retrieval.DEFAULT_TOP_K) -> DataFrame:
    """Questions that get other documents, or the same in another order, from one version of a saved index than from the other."""
    sides = []
    for name, number in (("old_docs", old), ("new_docs", new)):
        postings, vocab = knowledge.read_index(questions.sparkSession, index_dir, number)
        hits = retrieval.best_documents(questions, postings, vocab, "question_id", F.col("question"), k)
        sides.append(hits.groupBy("question_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "doc_id"))), lambda h: h["doc_id"]).alias(name)))
    none = F.array().cast("array<string>")
    both = sides[0].join(sides[1], "question_id", "full_outer").select("question_id", *[F.coalesce(c, none).alias(c) for c in ("old_docs", "new_docs")])
    return both.where("old_docs != new_docs")


def answer_table(spark: SparkSession, data_dir: str, qs: DataFrame,
                 tools: Sequence[answers.Tool] | None = None, query_id: str = "question_id",
                 text: str = "question") -> DataFrame:
    postings, vocab = kb_index(spark, data_dir)
    return answers.answer_questions(qs, kb_docs(spark, data_dir), postings, vocab, tools, query_id, text)


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_table(spark, data_dir, questions(spark, data_dir)).select(
        "question_id", "accepted", "reject_reason", "tools_used", "n_trace", "sources", "answer"
    )


def symbols_tool() -> answers.Tool:
    """A user tool: lists the ticker-like symbols a question names (five capitals, optional '.XB')."""
    def found(q):
        return F.array_distinct(F.regexp_extract_all(q, F.lit(r"\b([A-Z]{5}(?:\.XB)?)\b"), 1))

    return answers.Tool(
        "list_mentioned_symbols",
        lambda q: F.when(F.size(found(q)) > 0, F.concat(F.lit("Symbols mentioned: "), F.array_join(found(q), ", "),
                                                        F.lit("."))).otherwise(F.lit("No symbol mentioned.")),
        triggers=["ticker", "symbol", "símbolo", "ação", "acao"],
        description="Symbols named in the question.",
    )


def custom_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answering job with a user tool added after the built-in ones."""
    tools = [*answers.default_tools(), symbols_tool()]
    return answer_table(spark, data_dir, questions(spark, data_dir), tools).select(
        "question_id", "accepted", "reject_reason", "tools_used", "n_trace", "sources", "answer"
    )


def symbol_facts(spark: SparkSession, data_dir: str, asked: DataFrame) -> DataFrame:
    """Each listed symbol that a question names, with the last close and the risk of its series; null without clean bars."""
    listings = bars_src.read_listings(spark, path(data_dir, "listings"))
    named = mentions.mentioned_names(asked, listings, "question_id", "question", "symbol")
    closes = models.symbol_closes(spark, data_dir).join(named.select("symbol").distinct(), "symbol", "left_semi")
    last = closes.groupBy("symbol").agg(F.max_by("close", "bar_ts").alias("last_close"))
    facts = risk.risk_report(closes, ["symbol"]).join(last, "symbol")
    return named.join(facts, "symbol", "left").select("question_id", "symbol", "last_ts", "last_close", "volatility", "max_drawdown")


def symbol_facts_tool(facts: DataFrame) -> answers.Tool:
    """A user tool that gives a question one observation for each symbol it names, from the rows of ``symbol_facts``."""
    known = F.format_string("%s closed at %.2f on %s; changes spread by %.4f, and the deepest fall took %.4f off the peak.", "symbol", "last_close",
                            F.date_format("last_ts", "yyyy-MM-dd"), "volatility", "max_drawdown")
    text = F.when(F.col("last_ts").isNull(), F.concat("symbol", F.lit(" has no prices."))).otherwise(known)
    rows = facts.select("question_id", text.alias("observation"))
    return answers.Tool("look_up_symbols", always=True, description="Last price and risk of the symbols named in the question.",
                        lookup=lambda asked: rows.join(asked.select("question_id"), "question_id", "left_semi"))


def answer_symbol_questions(spark: SparkSession, data_dir: str, out_dir: str | None = None, more_tools: Sequence[answers.Tool] = ()) -> DataFrame:
    """Answer questions that name listed symbols with each one's price and risk, and return these figures.

    The tables ``symbol_facts`` and ``answers`` are written together under ``out_dir``, a fresh folder if not given.
    Further tools, such as those of ``answers.function_tool``, answer the same questions.
    """
    out_dir = out_dir or run_dir(spark, "symbol_answers")
    asked = answers.screen_inputs(questions(spark, data_dir)).where("accepted").select("question_id", "question")
    facts_dir = run_dir(spark, "symbol_facts")
    symbol_facts(spark, data_dir, asked).write.parquet(facts_dir)
    facts = spark.read.parquet(facts_dir)
    tools = [*answers.default_tools(), symbol_facts_tool(facts), *more_tools]
    answered = answer_table(spark, data_dir, asked.join(facts, "question_id", "left_semi"), tools)
    written = versioned.commit(spark, out_dir, replace={"symbol_facts": facts, "answers": answered})
    return versioned.read_version(spark, out_dir, written, "symbol_facts")


def client_question_load(spark: SparkSession, data_dir: str) -> DataFrame:
    screened = answers.screen_inputs(questions(spark, data_dir))
    routed = answers.route_tools(F.col("question"), answers.default_tools())
    risky = F.col("accepted") & F.array_contains(routed, answers.RISK_TOOL)
    return screened.groupBy("client_id", utc_date("asked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.sum(F.when(~F.col("accepted"), 1).otherwise(0)).cast("long").alias("n_rejected"),
        F.sum(F.when(risky, 1).otherwise(0)).cast("long").alias("n_risk"),
    )


def read_golden_set(spark: SparkSession, data_dir: str) -> DataFrame:
    items = documents.read_golden_table(spark, path(data_dir, "golden_items"))
    return documents.with_keyword_count(items).select("item_id", "question", "expected_keywords", "n_keywords")


def keyword_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.keyword_hit_rate(documents.read_golden_table(spark, path(data_dir, "golden_items")))


def evaluate_golden_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every golden question with the answering job, then score keywords against the answers."""
    items = documents.read_golden_table(spark, path(data_dir, "golden_items"))
    answered = answer_table(spark, data_dir, items, query_id="item_id", text="question")
    scored = items.join(answered.select("item_id", "answer"), "item_id", "left")
    return answers.keyword_hit_rate(scored, "expected_keywords", "answer")


def golden_context_recall(spark: SparkSession, data_dir: str, depth: int = 10) -> DataFrame:
    """Expected keywords found in the first 1 to ``depth`` documents retrieved for the evaluation questions."""
    items = documents.read_golden_table(spark, path(data_dir, "golden_items"))
    postings, vocab = kb_index(spark, data_dir)
    hits = retrieval.best_documents(items, postings, vocab, "item_id", F.col("question"), depth)
    return retrieval.recall_by_depth(items, hits, kb_docs(spark, data_dir), "item_id", "expected_keywords", depth)


def answer_blocking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose wording makes the output guard refuse answers, with the accepted questions each one silences.

    ``n_sole`` counts the questions that rewording this document alone would free.
    """
    docs = kb_docs(spark, data_dir)
    blocked = F.lit(False)
    for column in ("doc_id", "title", "content", "source"):
        blocked = blocked | has_blocked_pattern(F.col(column))
    blocking = docs.where(blocked).select("doc_id", "source")
    postings, vocab = kb_index(spark, data_dir)
    accepted = answers.screen_inputs(questions(spark, data_dir)).where("accepted")
    hits = retrieval.best_documents(accepted, postings, vocab, "question_id", F.col("question"))
    silenced = hits.join(blocking, "doc_id", "left_semi").groupBy("question_id").agg(F.collect_list("doc_id").alias("docs"))
    counts = silenced.select((F.size("docs") == 1).alias("sole"), F.explode("docs").alias("doc_id")).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_questions"), F.count_if("sole").alias("n_sole"))
    return blocking.join(counts, "doc_id", "left").select("doc_id", "source", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_questions", "n_sole")])


# Expected-result SQL (DuckDB dialect, RE2 regular expressions) over the raw tables registered as
# views under their names. RE2's ``(?i)`` folds Unicode case and its ``.`` stops only at '\n'.

_WS = r"[\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_BLOCKED = r"(?i)(ignore (all )?(previous|prior) instructions|reveal .*secret|api[_ -]?key|token|password)"
_D = "[0-9](?:_?[0-9])*"
_NUMBER = rf"[+-]?(?:{_D}(?:\.(?:{_D})?)?|\.{_D})(?:[eE][+-]?{_D})?|[+-]?(?i:nan|inf|infinity)"

_QUESTIONS_CTE = f"""
q AS (SELECT DISTINCT ON (question_id) * FROM questions ORDER BY question_id),
s AS (
  SELECT *, CASE WHEN question IS NULL OR regexp_full_match(question, '{_WS}*') THEN 'blank'
                 WHEN length(question) > 2000 THEN 'too_long'
                 WHEN regexp_matches(question, '{_BLOCKED}') THEN 'blocked_pattern' END AS reject_reason
  FROM q
),
r AS (
  SELECT *, list_filter([
      'retrieve_finance_context',
      CASE WHEN {' OR '.join(f"contains(lower(question), '{t}')" for t in answers.MODEL_TRIGGERS)} THEN 'describe_model_config' END,
      CASE WHEN {' OR '.join(f"contains(lower(question), '{t}')" for t in answers.RISK_TRIGGERS)} THEN 'estimate_market_risk' END,
      CASE WHEN {' OR '.join(f"contains(lower(question), '{t}')" for t in answers.DRIFT_TRIGGERS)} THEN 'explain_drift_policy' END
    ], lambda x: x IS NOT NULL) AS tools_used
  FROM s
)"""

SCREEN_INPUTS_SQL = f"WITH{_QUESTIONS_CTE} SELECT question_id, reject_reason IS NULL AS accepted, reject_reason FROM s"

SCREEN_OUTPUTS_SQL = f"""
SELECT doc_id, coalesce(regexp_matches(content, '{_BLOCKED}'), false) AS blocked
FROM (SELECT DISTINCT ON (doc_id) * FROM kb_docs ORDER BY doc_id)
"""

ROUTE_TOOLS_SQL = f"WITH{_QUESTIONS_CTE} SELECT question_id, tools_used FROM r WHERE reject_reason IS NULL"

CLIENT_QUESTION_LOAD_SQL = f"""WITH{_QUESTIONS_CTE}
SELECT client_id, (asked_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_questions,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS n_rejected,
       count(*) FILTER (WHERE reject_reason IS NULL AND list_contains(tools_used, 'estimate_market_risk')) AS n_risk
FROM r GROUP BY ALL
"""

EXTRACT_NUMBERS_SQL = f"""WITH{_QUESTIONS_CTE},
toks AS (
  SELECT question_id, list_filter(
           list_transform(string_split_regex(replace(coalesce(question, ''), ',', '.'), '{_WS}+'),
                          lambda w: trim(w, '[](){{}};:')),
           lambda w: regexp_full_match(w, '{_NUMBER}')) AS kept
  FROM q
)
SELECT question_id, (i - 1)::INT AS pos, replace(kept[i], '_', '')::DOUBLE AS value
FROM toks, LATERAL (SELECT unnest(range(1, len(kept) + 1)) AS i)
"""

READ_GOLDEN_SET_SQL = """
SELECT item_id, question, expected_keywords, coalesce(len(expected_keywords), 0)::INT AS n_keywords FROM golden_items
"""

KEYWORD_HIT_RATE_SQL = """
SELECT count(*) AS n_items, coalesce(sum(len(expected_keywords)), 0)::BIGINT AS n_keywords,
       coalesce(sum(len(list_filter(expected_keywords, lambda k: contains(lower(question), lower(k))))), 0)::BIGINT AS n_hits,
       CASE WHEN coalesce(sum(len(expected_keywords)), 0) = 0 THEN 0.0
            ELSE sum(len(list_filter(expected_keywords, lambda k: contains(lower(question), lower(k)))))
                 / sum(len(expected_keywords)) END AS hit_rate
FROM golden_items
"""

_TFIDF_CTE = f"""WITH{_QUESTIONS_CTE},
docs AS (SELECT DISTINCT ON (doc_id) * FROM kb_docs ORDER BY doc_id),
dt AS (SELECT doc_id, regexp_extract_all(lower(coalesce(title, '') || '. ' || coalesce(content, '')),
                                         '[\\pL\\pN_]{{2,}}') AS t FROM docs),
dterms AS (
  SELECT doc_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM dt
),
tc AS (SELECT doc_id, term, count(*) AS tf FROM dterms GROUP BY ALL),
vocab AS (SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf
          FROM tc GROUP BY term),
post AS (
  SELECT doc_id, term, tf, df, idf,
         tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY doc_id)) AS weight
  FROM tc JOIN vocab USING (term)
)"""


def _scores_cte(queries: str, qid: str, text: str, k: int = 3) -> str:
    return f""",
qt AS (SELECT {qid}, regexp_extract_all(lower(coalesce({text}, '')), '[\\pL\\pN_]{{2,}}') AS t FROM {queries}),
qterms AS (SELECT {qid}, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM qt),
qc AS (SELECT {qid}, term, count(*) * any_value(idf) AS w FROM qterms JOIN vocab USING (term) GROUP BY ALL),
qw AS (SELECT {qid}, term, w / sqrt(sum(w * w) OVER (PARTITION BY {qid})) AS qweight FROM qc),
scores AS (
  SELECT {qid}, doc_id, sum(qweight * weight) AS score FROM qw JOIN post USING (term) GROUP BY ALL HAVING sum(qweight * weight) > 0
),
ranked AS (
  SELECT {qid}, row_number() OVER (PARTITION BY {qid} ORDER BY round(score, 12) DESC, doc_id DESC)::INT AS rank, doc_id, score
  FROM scores QUALIFY rank <= {k}
)"""


TERM_COUNTS_SQL = _TFIDF_CTE + " SELECT doc_id, term, tf FROM tc"
TFIDF_INDEX_SQL = _TFIDF_CTE + " SELECT doc_id, term, df, idf, weight FROM post"
COSINE_SCORES_SQL = _TFIDF_CTE + _scores_cte("q", "question_id", "question") + " SELECT * FROM scores"
RETRIEVE_TOP_K_SQL = _TFIDF_CTE + _scores_cte("q", "question_id", "question") + " SELECT * FROM ranked"
RETRIEVE_FOR_BENCHMARK_SQL = _TFIDF_CTE + _scores_cte("benchmark", "item_id", "text") + " SELECT * FROM ranked"
ANSWER_SOURCES_SQL = _TFIDF_CTE + _scores_cte("q", "question_id", "question") + """
SELECT q.question_id, coalesce(list_sort(list_distinct(list(d.source) FILTER (WHERE d.source IS NOT NULL))), []::VARCHAR[]) AS sources
FROM q LEFT JOIN ranked USING (question_id) LEFT JOIN docs d USING (doc_id)
GROUP BY q.question_id
"""

GOLDEN_CONTEXT_RECALL_SQL = _TFIDF_CTE + _scores_cte("golden_items", "item_id", "question", 10) + """,
keywords AS (SELECT item_id, unnest(expected_keywords) AS keyword FROM golden_items),
firsts AS (
  SELECT item_id, keyword, (SELECT min(rank) FROM ranked JOIN docs USING (doc_id) WHERE ranked.item_id = k.item_id AND (
           contains(lower(title), lower(keyword)) OR contains(lower(content), lower(keyword)) OR contains(lower(source), lower(keyword)))) AS first
  FROM keywords k
)
SELECT depth::INT AS depth, (SELECT count(*) FROM firsts) AS n_keywords, (SELECT count(*) FROM firsts WHERE first <= depth) AS n_hits,
       (SELECT coalesce(count(*) FILTER (WHERE first <= depth) / nullif(count(*), 0), 0.0) FROM firsts) AS hit_rate
FROM range(1, 11) t(depth)
"""
ANSWER_BLOCKING_DOCUMENTS_SQL = _TFIDF_CTE + _scores_cte("(SELECT * FROM s WHERE reject_reason IS NULL)", "question_id", "question") + f""",
blocking AS (SELECT doc_id, source FROM docs WHERE {" OR ".join(f"coalesce(regexp_matches({c}, '{_BLOCKED}'), false)" for c in ("doc_id", "title", "content", "source"))}),
silenced AS (SELECT question_id, doc_id, count(*) OVER (PARTITION BY question_id) AS n FROM ranked JOIN blocking USING (doc_id))
SELECT doc_id, source, count(n) AS n_questions, count(*) FILTER (WHERE n = 1) AS n_sole FROM blocking LEFT JOIN silenced USING (doc_id) GROUP BY ALL
"""
