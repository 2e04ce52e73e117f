"""Names found in texts, against a search of every text for every name."""

import random

from seriesops.operators import mentions, risk
from seriesops.plans import models, qa
from tests.oracle import rows_of_spark


def brute_mentions(text, names):
    word = lambda c: c.isalpha() or c.isdecimal()
    places = {(i, i + len(n), n) for n in names if n and any(map(word, n)) for i in range(len(text or ""))
              if text.startswith(n, i) and not (i and word(text[i - 1])) and not word(text[i + len(n):i + len(n) + 1] or " ")}
    return {n for i, j, n in places if not any(a <= i and j <= b and b - a > j - i for a, b, _ in places)}


def test_names_equal_a_search_for_every_name(spark):
    names = ["AB", "AB.XB", "XB", "^AB", "A-B", "B-A", "A-B-A", "--", "É1", "AB AB", "", None]
    rng = random.Random(5)
    texts = ["".join(rng.choice(["AB", "A", "B", ".XB", "-", " ", "^", "É1", "x", "😀"]) for _ in range(rng.randrange(12))) for _ in range(400)] + [None, "AB " * 3000]
    found = mentions.mentioned_names(spark.createDataFrame(list(enumerate(texts)), "id int, body string"),
                                     spark.createDataFrame([(n,) for n in names * 2], "symbol string"), "id", "body", "symbol").collect()
    assert len(found) == len(set(found)) > 200
    assert {tuple(r) for r in found} == {(i, n) for i, t in enumerate(texts) for n in brute_mentions(t, names)}


def test_symbol_questions_get_the_figures_of_each_series(spark, sf0001, tmp_path):
    out = str(tmp_path / "answers")
    facts = qa.answer_symbol_questions(spark, sf0001, out)
    symbols = [r.symbol for r in spark.read.parquet(f"{sf0001}/listings.parquet").select("symbol").distinct().collect()]
    asked = qa.screen_inputs(spark, sf0001).where("accepted").select("question_id").join(qa.questions(spark, sf0001), "question_id").collect()
    rows = facts.collect()
    assert rows and {(r.question_id, r.symbol) for r in rows} == {(q.question_id, s) for q in asked for s in brute_mentions(q.question, symbols)}
    report = {r.symbol: r for r in risk.risk_report(models.symbol_closes(spark, sf0001), ["symbol"]).collect()}
    for r in rows:
        expected = report.get(r.symbol)
        assert (r.last_ts, r.volatility, r.max_drawdown) == ((expected.last_ts, expected.volatility, expected.max_drawdown) if expected else (None,) * 3)
    answered = qa.versioned.read(spark, out, "answers")
    assert {r.question_id for r in answered.collect()} == {r.question_id for r in rows}
    text = {r.question_id: " ".join(r.trace) for r in answered.where("accepted").collect()}
    assert all(f"Found: {r.symbol} " in text[r.question_id] for r in rows if r.question_id in text)
    assert rows_of_spark(facts) == rows_of_spark(qa.versioned.read(spark, out, "symbol_facts"))
