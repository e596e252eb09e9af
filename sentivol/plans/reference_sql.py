"""Reference SQL (DuckDB dialect) stating what the exactly-defined jobs return.

Each constant is one query over the raw tables registered as views under
their own names.  The tests run them in DuckDB and compare with the Spark
jobs; they restate the rules independently of the Spark code.  Shared
fragments spell out the strict parsing and the cleaning rules once.
Timestamps are naive UTC; time-zone columns are converted with
``timezone('UTC', ...)``.
"""

from __future__ import annotations

# Unicode white space as a regular-expression class body.
_WS = r"\p{Z}\t-\r\x{1c}-\x{1f}\x{85}"
_WORD = r"\p{L}\p{N}_"


def _trim_ws(c: str) -> str:
    return "regexp_replace(" + c + ", '^[" + _WS + "]+|[" + _WS + "]+$', '', 'g')"


def _strict_double(c: str) -> str:
    t = _trim_ws(c)
    return ("CASE WHEN regexp_full_match(" + t + r", '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
            " AND isfinite(TRY_CAST(" + t + " AS DOUBLE)) THEN TRY_CAST(" + t + " AS DOUBLE) END")


def _strict_long(c: str) -> str:
    t = _trim_ws(c)
    return ("CASE WHEN regexp_full_match(" + t + r", '[+-]?\d+') THEN TRY_CAST(" + t
            + " AS BIGINT) END")


def _strict_date(c: str) -> str:
    return ("CASE WHEN regexp_full_match(" + c + r", '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime("
            + c + ", '%Y-%m-%d') AS DATE) END")


def _parse_datetime(c: str) -> str:
    return ("CASE WHEN regexp_full_match(" + c + r", '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\+00:00)?')"
            " THEN try_strptime(substr(" + c + ", 1, 10) || ' ' || substr(" + c
            + ", 12, 8), '%Y-%m-%d %H:%M:%S')"
            " WHEN regexp_full_match(" + c + r", '\d{4}-\d{2}-\d{2}') THEN try_strptime(" + c
            + ", '%Y-%m-%d') END")


def _epoch(c: str) -> str:
    return "CASE WHEN " + c + " BETWEEN 0 AND 253402300799 THEN make_timestamp(" + c + " * 1000000) END"


# ---------------------------------------------------------------- prices

_VENDOR_TYPED = (
    "SELECT export_id, symbol, " + _strict_date("date") + " AS date, "
    + _strict_double("open") + " AS open, " + _strict_double("high") + " AS high, "
    + _strict_double("low") + " AS low, " + _strict_double("close") + " AS close, "
    + _strict_long("volume") + " AS volume FROM quote_exports"
)

VENDOR_BARS_SQL = (
    "SELECT * FROM (" + _VENDOR_TYPED + ") WHERE date IS NOT NULL AND close IS NOT NULL"
)

PRICE_CLEANING_LOSS_SQL = (
    "SELECT symbol, count(*) AS rows_in, "
    "count(*) FILTER (WHERE date IS NOT NULL AND close IS NOT NULL) AS rows_kept, "
    "count(*) FILTER (WHERE date IS NULL OR close IS NULL) AS rows_dropped, "
    "count(*) FILTER (WHERE date IS NULL) AS bad_date, "
    "count(*) FILTER (WHERE close IS NULL) AS bad_close "
    "FROM (" + _VENDOR_TYPED + ") GROUP BY symbol"
)

_VENDOR_RATIO = (
    "SELECT *, CASE WHEN prev <> 0 AND isfinite(close / prev) THEN close / prev END AS ratio FROM ("
    "SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date, export_id) AS prev "
    "FROM (" + VENDOR_BARS_SQL + "))"
)

SIMPLE_VOLATILITY_SQL = (
    "SELECT export_id, symbol, date, close, ratio - 1 AS simple_return, "
    "abs(ratio - 1) AS daily_volatility_simple FROM (" + _VENDOR_RATIO + ") WHERE ratio IS NOT NULL"
)

_VENDOR_LOG = (
    "SELECT export_id, symbol, date, close, ln(ratio) AS log_return, abs(ln(ratio)) AS a "
    "FROM (" + _VENDOR_RATIO + ") WHERE ratio > 0"
)

LOG_VOLATILITY_SQL = (
    "SELECT r.export_id, r.symbol, r.date, r.close, r.log_return, "
    "least(greatest(r.a, b.lo), b.hi) AS daily_volatility_log FROM (" + _VENDOR_LOG + ") r "
    "JOIN (SELECT symbol, quantile_cont(a, 0.01) AS lo, quantile_cont(a, 0.99) AS hi "
    "FROM (" + _VENDOR_LOG + ") GROUP BY symbol) b USING (symbol)"
)

VOLATILITY_QUANTILE_BOUNDS_SQL = (
    "SELECT symbol, count(*) AS n_returns, quantile_cont(a, 0.01) AS lower, "
    "quantile_cont(a, 0.99) AS upper FROM (" + _VENDOR_LOG + ") GROUP BY symbol"
)

TRAIN_ONLY_WINSORIZED_VOLATILITY_SQL = (
    "WITH p AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date, export_id) - 1 AS pos, "
    "count(*) OVER (PARTITION BY symbol) AS n FROM (" + _VENDOR_LOG + ")), "
    "s AS (SELECT *, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM p), "
    "b AS (SELECT symbol, quantile_cont(a, 0.01) AS lower, quantile_cont(a, 0.99) AS upper "
    "FROM s WHERE split = 'train' GROUP BY symbol) "
    "SELECT export_id, symbol, date, split, lower, upper, least(greatest(a, lower), upper) "
    "AS daily_volatility_log FROM s JOIN b USING (symbol)"
)

_PAGES = (
    "SELECT page_id, asset_id, symbol, fetched_at, "
    "TRY_CAST(json_extract_string(body, '$.Response') AS VARCHAR) AS response, "
    "json_extract_string(body, '$.Message') AS message, "
    "TRY_CAST(json_extract(body, '$.Data.Data') AS STRUCT(time BIGINT, open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, volumefrom DOUBLE, volumeto DOUBLE)[]) AS bars "
    "FROM price_pages"
)

PRICE_PAGE_AUDIT_SQL = (
    "SELECT page_id, asset_id, is_error, CASE WHEN is_error THEN message END AS message, "
    "(NOT is_error AND bar_count = 0) AS is_empty, bar_count, earliest_time, "
    "coalesce(earliest_time <= 1293840000, false) AS reached_start, earliest_time - 1 AS next_to_ts "
    "FROM (SELECT *, coalesce(response <> 'Success', true) AS is_error, "
    "CAST(coalesce(len(bars), 0) AS INTEGER) AS bar_count, "
    "list_min(list_transform(bars, lambda b: b.time)) AS earliest_time FROM (" + _PAGES + "))"
)

_CANDIDATES = (
    "SELECT asset_id, symbol, fetched_at, page_id, b.time AS time, b.open AS open, b.high AS high, "
    "b.low AS low, b.close AS close, b.volumefrom AS volumefrom, b.volumeto AS volumeto "
    "FROM (SELECT *, unnest(bars) AS b FROM (" + _PAGES + ") "
    "WHERE response = 'Success' AND len(bars) > 0)"
)

PRICE_HISTORY_SQL = (
    "SELECT asset_id, symbol, date, open, high, low, close, volumefrom, volumeto FROM ("
    "SELECT *, CAST(make_timestamp(time * 1000000) AS DATE) AS date, row_number() OVER ("
    "PARTITION BY asset_id, CAST(make_timestamp(time * 1000000) AS DATE) "
    "ORDER BY fetched_at DESC, page_id DESC) AS rk FROM (" + _CANDIDATES + ") "
    "WHERE time BETWEEN 0 AND 253402300799) WHERE rk = 1 AND date >= DATE '2011-01-01'"
)

LATEST_BARS_SQL = (
    "SELECT asset_id, CAST(rk AS INTEGER) AS rank, date, close, volumeto FROM ("
    "SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date DESC) AS rk FROM ("
    + PRICE_HISTORY_SQL + ")) WHERE rk <= 5"
)

_BAR_LOG = (
    "SELECT *, ln(ratio) AS log_return, abs(ln(ratio)) AS a FROM ("
    "SELECT *, CASE WHEN prev <> 0 AND isfinite(close / prev) THEN close / prev END AS ratio FROM ("
    "SELECT *, lag(close) OVER (PARTITION BY asset_id ORDER BY date) AS prev FROM ("
    + PRICE_HISTORY_SQL + "))) WHERE ratio > 0"
)

BAR_VOLATILITY_SQL = (
    "SELECT asset_id, symbol, date, close, ratio - 1 AS simple_return, "
    "abs(ratio - 1) AS daily_volatility_simple, log_return, "
    "least(greatest(a, lo), hi) AS daily_volatility_log FROM (" + _BAR_LOG + ") "
    "JOIN (SELECT asset_id, quantile_cont(a, 0.01) AS lo, quantile_cont(a, 0.99) AS hi FROM ("
    + _BAR_LOG + ") GROUP BY asset_id) USING (asset_id)"
)

ROLLING_REALIZED_VOLATILITY_SQL = (
    "SELECT asset_id, symbol, date, log_return, "
    "CASE WHEN count(log_return) OVER w7 = 7 THEN stddev_samp(log_return) OVER w7 END "
    "AS realized_vol_7d, "
    "CASE WHEN count(log_return) OVER w30 = 30 THEN stddev_samp(log_return) OVER w30 END "
    "AS realized_vol_30d FROM (" + _BAR_LOG + ") WINDOW "
    "w7 AS (PARTITION BY asset_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), "
    "w30 AS (PARTITION BY asset_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"
)

VENDOR_CLOSE_RECONCILIATION_SQL = (
    "SELECT v.export_id, v.symbol, v.date, a.close AS close_api, v.close AS close_vendor, "
    "CASE WHEN a.close <> 0 THEN abs(v.close - a.close) / a.close END AS rel_diff "
    "FROM (" + VENDOR_BARS_SQL + ") v JOIN (" + PRICE_HISTORY_SQL + ") a "
    "ON v.symbol = a.symbol AND v.date = a.date"
)

# ---------------------------------------------------------------- comments

_DUMPS = (
    "SELECT comment_id, forum, " + _epoch("created_utc") + " AS datetime, body, score, 0 AS src "
    "FROM comments_epoch UNION ALL "
    "SELECT comment_id, forum, " + _parse_datetime("datetime") + " AS datetime, body, score, 1 AS src "
    "FROM comments_dated"
)

MERGE_COMMENTS_SQL = (
    "SELECT datetime, body, score FROM (SELECT *, row_number() OVER (PARTITION BY datetime, body "
    "ORDER BY src, comment_id, score DESC NULLS LAST) AS rk FROM (" + _DUMPS + ")) WHERE rk = 1"
)

COMMENT_DEDUP_LOSS_SQL = (
    "SELECT count(*) FILTER (WHERE src = 0) AS rows_epoch, count(*) FILTER (WHERE src = 1) AS rows_dated, "
    "count(*) AS rows_in, (SELECT count(*) FROM (" + MERGE_COMMENTS_SQL + ")) AS rows_kept, "
    "count(*) - (SELECT count(*) FROM (" + MERGE_COMMENTS_SQL + ")) AS rows_dropped, "
    "count(*) FILTER (WHERE datetime IS NULL) AS null_datetime, "
    "(SELECT count(*) FROM (" + MERGE_COMMENTS_SQL + ") WHERE datetime IS NULL) AS kept_null_datetime "
    "FROM (" + _DUMPS + ")"
)


def _profile(source: str, rows: str) -> str:
    return ("SELECT '" + source + "' AS source, count(*) AS n_rows, "
            "count(*) FILTER (WHERE datetime IS NULL) AS n_null, min(datetime) AS earliest, "
            "max(datetime) AS latest, avg(epoch_us(datetime) / 1000000.0) AS mean_epoch FROM ("
            + rows + ")")


COMMENT_TIME_PROFILE_SQL = (
    _profile("epoch", "SELECT * FROM (" + _DUMPS + ") WHERE src = 0") + " UNION ALL "
    + _profile("dated", "SELECT * FROM (" + _DUMPS + ") WHERE src = 1") + " UNION ALL "
    + _profile("merged", MERGE_COMMENTS_SQL)
)

_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&nbsp;", "\u00a0"),
             ("&middot;", "\u00b7"), ("&copy;", "\u00a9"), ("&amp;", "&")]


def _clean_lexicon(c: str) -> str:
    s = "CASE WHEN regexp_matches(coalesce(" + c + ", ''), '[^" + _WS + "]') THEN " + c + " ELSE '' END"
    s = ("regexp_replace(" + s + r", '(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->', '', 'g')")
    s = "regexp_replace(" + s + r", '<[\p{L}/!?][^>]*>', '', 'g')"
    for entity, char in _ENTITIES:
        s = "replace(" + s + ", '" + entity + "', '" + char + "')"
    s = "regexp_replace(" + s + ", '[^" + _WORD + _WS + ".,!?''\"\\-]', '', 'g')"
    s = "trim(regexp_replace(" + s + ", '[" + _WS + "]+', ' ', 'g'))"
    s = "regexp_replace(" + s + ", '[" + _WS + r"]+([.,!?])', '\1', 'g')"
    s = "trim(regexp_replace(" + s + ", '[" + _WS + "]+', ' ', 'g'))"
    return "regexp_replace(" + s + ", 'www.[" + _WORD + "]+.com', '', 'g')"


CLEAN_COMMENTS_LEXICON_SQL = (
    "SELECT datetime, body, score, " + _clean_lexicon("body") + " AS cleaned_body FROM ("
    + MERGE_COMMENTS_SQL + ")"
)


def _round_half_even(num: str, den: str, decimals: int) -> str:
    scale = 10 ** decimals
    n = "(" + num + ") * " + str(scale)
    q = "(" + n + ") // (" + den + ")"
    r = "(" + n + ") - (" + q + ") * (" + den + ")"
    return ("CASE WHEN (" + den + ") > 0 THEN CAST(CASE WHEN 2 * (" + r + ") > (" + den + ") THEN "
            + q + " + 1 WHEN 2 * (" + r + ") = (" + den + ") AND (" + q + ") % 2 = 1 THEN " + q
            + " + 1 ELSE " + q + " END AS DOUBLE) / " + str(float(scale)) + " ELSE 0.0 END")


_STATS_BASE = (
    "SELECT datetime, body, CAST(length(coalesce(body, '')) AS INTEGER) AS chars_before, "
    "CAST(length(cleaned_body) AS INTEGER) AS chars_after, "
    "CAST(len(regexp_extract_all(coalesce(body, ''), '[^" + _WS + "]+')) AS INTEGER) AS words_before, "
    "CAST(len(regexp_extract_all(cleaned_body, '[^" + _WS + "]+')) AS INTEGER) AS words_after "
    "FROM (" + CLEAN_COMMENTS_LEXICON_SQL + ")"
)

COMMENT_CLEANING_STATS_SQL = (
    "SELECT *, chars_before - chars_after AS chars_removed, "
    + _round_half_even("chars_before - chars_after", "chars_before", 2)
    + " AS removed_fraction FROM (" + _STATS_BASE + ")"
)

CLEANING_SUMMARY_SQL = (
    "SELECT *, " + _round_half_even("chars_removed * 100", "chars_before", 1)
    + " AS removed_percent FROM (SELECT count(*) AS n_texts, "
    "CAST(coalesce(sum(chars_before), 0) AS BIGINT) AS chars_before, "
    "CAST(coalesce(sum(chars_after), 0) AS BIGINT) AS chars_after, "
    "CAST(coalesce(sum(words_before), 0) AS BIGINT) AS words_before, "
    "CAST(coalesce(sum(words_after), 0) AS BIGINT) AS words_after, "
    "CAST(coalesce(sum(chars_before - chars_after), 0) AS BIGINT) AS chars_removed "
    "FROM (" + _STATS_BASE + "))"
)

COMMENT_CLEANING_SAMPLE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY datetime NULLS LAST, body NULLS LAST) AS INTEGER) AS rank, "
    "datetime, body, cleaned_body FROM (SELECT * FROM (" + CLEAN_COMMENTS_LEXICON_SQL + ") "
    "ORDER BY datetime NULLS LAST, body NULLS LAST LIMIT 100)"
)

_SURVIVORS = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY src, "
    "score DESC NULLS LAST, datetime NULLS LAST, forum, body NULLS FIRST) AS rk FROM (" + _DUMPS + ")) "
    "WHERE rk = 1"
)

FORUM_DAILY_ACTIVITY_SQL = (
    "SELECT forum, CAST(datetime AS DATE) AS date, count(*) AS post_count, "
    "CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score FROM (" + _SURVIVORS + ") "
    "WHERE datetime IS NOT NULL GROUP BY forum, CAST(datetime AS DATE)"
)


def _lexicon_scores(rows: str, key: str) -> str:
    """Compound lexicon score of ``cleaned_body`` per row of ``rows`` keyed by ``key``."""
    tokens = ("list_filter(list_transform(string_split_regex(lower(cleaned_body), '[" + _WS
              + "]+'), lambda t: regexp_replace(t, '^[.,!?''\"\\-]+|[.,!?''\"\\-]+$', '', 'g')), "
              "lambda t: t <> '')")
    return (
        "WITH r AS (SELECT *, " + tokens + " AS toks FROM (" + rows + ")), "
        "t AS (SELECT " + key + ", unnest(toks) AS tok, generate_subscripts(toks, 1) AS i FROM r), "
        "k AS (SELECT t.*, l.kind, l.valence FROM t LEFT JOIN lexicon l ON l.word = t.tok), "
        "w AS (SELECT *, lag(kind, 1) OVER o AS k1, lag(kind, 2) OVER o AS k2, "
        "lag(kind, 3) OVER o AS k3, lag(valence, 1) OVER o AS v1 FROM k "
        "WINDOW o AS (PARTITION BY " + key + " ORDER BY i)), "
        "c AS (SELECT " + key + ", CASE WHEN 'negation' IN (coalesce(k1, ''), coalesce(k2, ''), "
        "coalesce(k3, '')) THEN valence * -0.74 ELSE valence END AS v0, k1, v1 FROM w "
        "WHERE kind = 'valence'), "
        "s AS (SELECT " + key + ", sum(v0 + CASE WHEN k1 = 'booster' THEN abs(v1) * sign(v0) "
        "ELSE 0 END) AS s FROM c GROUP BY " + key + ") "
        "SELECT r.* EXCLUDE (toks), CASE WHEN s.s IS NULL THEN 0.0 ELSE s.s / sqrt(s.s * s.s + 15) "
        "END AS vader_score FROM r LEFT JOIN s USING (" + key + ")"
    )


COMMENT_LEXICON_SCORES_SQL = (
    "SELECT datetime, body, score, cleaned_body, vader_score FROM ("
    + _lexicon_scores("SELECT *, row_number() OVER () AS rid FROM (" + CLEAN_COMMENTS_LEXICON_SQL
                      + ")", "rid") + ")"
)

DAILY_SOCIAL_SENTIMENT_SQL = (
    "SELECT CAST(datetime AS DATE) AS date, avg(vader_score) AS vader_score, count(*) AS post_count "
    "FROM (" + COMMENT_LEXICON_SCORES_SQL + ") WHERE datetime IS NOT NULL GROUP BY 1"
)

FORUM_DAILY_SENTIMENT_SQL = (
    "SELECT forum, CAST(datetime AS DATE) AS date, count(*) AS post_count, "
    "avg(vader_score) AS vader_score FROM ("
    + _lexicon_scores("SELECT comment_id, forum, datetime, " + _clean_lexicon("body")
                      + " AS cleaned_body FROM (" + _SURVIVORS + ") WHERE datetime IS NOT NULL",
                      "comment_id") + ") GROUP BY 1, 2"
)

# ---------------------------------------------------------------- news


def _clean_article(c: str) -> str:
    s = "regexp_replace(lower(" + c + r"), '\n?\p{Nd}+\.[" + _WS + "]+[^\\n]*', '', 'g')"
    return "trim(regexp_replace(" + s + ", '[" + _WS + "]+', ' ', 'g'))"


NEWS_MODEL_INPUT_SQL = (
    "SELECT article_id, symbol, source, ts AS date_time, CAST(ts AS DATE) AS date, title, "
    "title || ' [SEP] ' || CASE WHEN len(string_split(b, ' ')) > 400 THEN "
    "array_to_string(string_split(b, ' ')[-400:], ' ') ELSE b END AS finbert_text FROM ("
    "SELECT *, " + _parse_datetime("date_time") + " AS ts, " + _clean_article("article_text")
    + " AS b FROM news_articles WHERE date_time IS NOT NULL AND title IS NOT NULL "
    "AND article_text IS NOT NULL) WHERE ts IS NOT NULL"
)


def _latest_valid(kind: str, model: str, classes: tuple[str, str, str]) -> str:
    wanted = "[" + ", ".join("'" + c + "'" for c in sorted(classes)) + "]"
    probs = ", ".join(
        "p[list_position(labels, '" + c + "')] AS " + c for c in classes)
    return (
        "SELECT doc_id, scored_at, " + probs + " FROM (SELECT *, list_transform(logits, lambda x: "
        "exp(x - list_max(logits)) / list_sum(list_transform(logits, lambda y: "
        "exp(y - list_max(logits))))) AS p, "
        "row_number() OVER (PARTITION BY doc_id ORDER BY scored_at DESC, score_id DESC) AS rk "
        "FROM text_logits WHERE doc_kind = '" + kind + "' AND model = '" + model + "' "
        "AND len(logits) = 3 AND list_count(logits) = 3 "
        "AND len(list_filter(logits, lambda x: isfinite(x))) = 3 "
        "AND len(labels) = 3 AND list_sort(labels) = " + wanted + ") WHERE rk = 1"
    )


ARTICLE_SENTIMENT_SCORES_SQL = (
    "SELECT doc_id AS article_id, negative, neutral, positive, positive - negative AS sentiment_score, "
    "timezone('UTC', scored_at) AS scored_at FROM ("
    + _latest_valid("article", "tone-3c-v1", ("negative", "neutral", "positive")) + ")"
)

DAILY_NEWS_SENTIMENT_SQL = (
    "SELECT sym AS symbol, date, avg(sentiment_score) AS news_sentiment, count(*) AS n_articles "
    "FROM (SELECT upper(trim(m.symbol)) AS sym, m.date, s.sentiment_score FROM ("
    + NEWS_MODEL_INPUT_SQL + ") m JOIN (" + ARTICLE_SENTIMENT_SCORES_SQL + ") s USING (article_id)) "
    "WHERE sym IS NOT NULL AND sym <> '' GROUP BY sym, date"
)

HEADLINE_BULLISHNESS_SQL = (
    "SELECT h.headline_id, h.symbol, timezone('UTC', h.published) AS published, h.publisher, h.url, "
    "s.entailment - s.contradiction AS bart_mnli_bullish_score FROM headlines h LEFT JOIN ("
    + _latest_valid("headline", "nli-zs-v2", ("contradiction", "neutral", "entailment"))
    + ") s ON s.doc_id = h.headline_id"
)

DAILY_HEADLINE_BULLISHNESS_SQL = (
    "SELECT upper(trim(symbol)) AS symbol, CAST(published AS DATE) AS date, "
    "avg(bart_mnli_bullish_score) AS bullishness, count(*) AS n_headlines FROM ("
    + HEADLINE_BULLISHNESS_SQL + ") WHERE upper(trim(symbol)) <> '' AND published IS NOT NULL "
    "AND bart_mnli_bullish_score IS NOT NULL GROUP BY 1, 2"
)

NEWS_COVERAGE_PROFILE_SQL = (
    "WITH a AS (SELECT upper(trim(symbol)) AS symbol, article_id AS id, date, 'a' AS kind FROM ("
    + NEWS_MODEL_INPUT_SQL + ")), h AS (SELECT upper(trim(symbol)) AS symbol, headline_id AS id, "
    "CAST(timezone('UTC', published) AS DATE) AS date, 'h' AS kind FROM headlines "
    "WHERE published IS NOT NULL), u AS (SELECT * FROM a UNION ALL SELECT * FROM h) "
    "SELECT symbol, count(DISTINCT id) FILTER (WHERE kind = 'a') AS n_articles, "
    "count(DISTINCT id) FILTER (WHERE kind = 'h') AS n_headlines, min(date) AS first_date, "
    "max(date) AS last_date FROM u WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol"
)

_NUMBERED_LINE = r"(?m)^[\p{Z}\t\x{0b}-\r\x{1c}-\x{1f}\x{85}]*\p{Nd}+\.[" + _WS + r"]+[^\n]*"

ARTICLE_CLEANING_LOSS_SQL = (
    "WITH kept AS (SELECT article_id, any_value(source) AS source, any_value(article_text) AS t FROM news_articles "
    "WHERE title IS NOT NULL AND article_text IS NOT NULL AND (" + _parse_datetime("date_time") + ") IS NOT NULL "
    "GROUP BY article_id), words AS (SELECT source, regexp_extract_all(lower(t), '[^" + _WS + "]+') AS a, "
    "regexp_extract_all(" + _clean_article("t") + ", '[^" + _WS + "]+') AS b, "
    "regexp_extract_all(regexp_replace(lower(t), '" + _NUMBERED_LINE + "', '', 'g'), '[^" + _WS + "]+') AS c FROM kept) "
    "SELECT source, count(*) AS n_articles, sum(len(a))::BIGINT AS words_in, sum(len(b))::BIGINT AS words_left, "
    "sum(least(len(b), 400))::BIGINT AS words_model, sum(len(c))::BIGINT AS words_left_anchored, "
    "count(*) FILTER (WHERE b <> c) AS n_articles_cut FROM words GROUP BY source"
)

VOLATILE_DAY_BRIEFING_SQL = (
    "WITH days AS (SELECT asset_id, date, max(realized_vol) AS v FROM daily_panel WHERE NOT isnan(realized_vol) "
    "GROUP BY asset_id, date), volatile AS (SELECT a.asset_id, a.date FROM days a JOIN days b USING (asset_id) "
    "GROUP BY a.asset_id, a.date HAVING 100 * count(*) FILTER (WHERE b.v > a.v) < count(*)), "
    "c AS (SELECT v.asset_id, v.date, 'comment' AS kind, body AS text, m.score::DOUBLE AS weight, row_number() OVER ("
    "PARTITION BY v.asset_id, v.date ORDER BY m.score DESC NULLS LAST, m.datetime, body) AS rank FROM volatile v JOIN ("
    + MERGE_COMMENTS_SQL + ") m ON m.datetime::DATE = v.date WHERE regexp_matches(body, '[^" + _WS + "]') "
    "AND body NOT IN ('[deleted]', '[removed]')), "
    "h AS (SELECT v.asset_id, v.date, 'headline' AS kind, t.title AS text, s.bart_mnli_bullish_score AS weight, row_number() OVER ("
    "PARTITION BY v.asset_id, v.date ORDER BY abs(round(s.bart_mnli_bullish_score, 6)) DESC NULLS LAST, s.headline_id) AS rank "
    "FROM volatile v JOIN assets a USING (asset_id) JOIN (" + HEADLINE_BULLISHNESS_SQL + ") s ON s.published::DATE = v.date "
    "AND upper(trim(s.symbol)) = upper(trim(a.symbol)) JOIN headlines t USING (headline_id) WHERE t.title IS NOT NULL) "
    "SELECT asset_id, date, kind, rank::INTEGER AS rank, text, weight FROM (SELECT * FROM c UNION ALL SELECT * FROM h) WHERE rank <= 5"
)

# ---------------------------------------------------------------- daily panel

_PANEL = (
    "SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date, realized_vol NULLS FIRST, "
    "price NULLS FIRST, vader_score NULLS FIRST, post_count NULLS FIRST, news_sentiment NULLS FIRST) "
    "- 1 AS position, count(*) OVER (PARTITION BY asset_id) AS n FROM (SELECT DISTINCT * FROM daily_panel)"
)

DESIGN_MATRIX_SQL = (
    "SELECT asset_id, date, y, realized_vol_lag1, realized_vol_lag3, realized_vol_lag7, "
    "vader_score_lag1, vader_score_lag3, vader_score_lag7 FROM (SELECT asset_id, date, y, "
    "lag(y, 1) OVER o AS realized_vol_lag1, lag(y, 3) OVER o AS realized_vol_lag3, "
    "lag(y, 7) OVER o AS realized_vol_lag7, lag(vader_score, 1) OVER o AS vader_score_lag1, "
    "lag(vader_score, 3) OVER o AS vader_score_lag3, lag(vader_score, 7) OVER o AS vader_score_lag7 "
    "FROM (SELECT *, CASE WHEN realized_vol > -1 THEN ln(1 + realized_vol) END AS y FROM (" + _PANEL
    + ")) WINDOW o AS (PARTITION BY asset_id ORDER BY position)) "
    "WHERE y IS NOT NULL AND realized_vol_lag1 IS NOT NULL AND realized_vol_lag3 IS NOT NULL "
    "AND realized_vol_lag7 IS NOT NULL AND vader_score_lag1 IS NOT NULL "
    "AND vader_score_lag3 IS NOT NULL AND vader_score_lag7 IS NOT NULL"
)

def _null_if_undefined(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}"


DESIGN_ROW_LOSS_SQL = (
    "WITH known AS (SELECT DISTINCT asset_id, date, post_count, "
    + ", ".join(map(_null_if_undefined, ("realized_vol", "price", "vader_score", "news_sentiment"))) + " FROM daily_panel), "
    "logged AS (SELECT *, CASE WHEN realized_vol > -1 THEN ln(1 + realized_vol) END AS y FROM known), "
    "lagged AS (SELECT *, " + " AND ".join(f"lag({c}, {k}) OVER o IS NOT NULL" for c in ("y", "vader_score") for k in (1, 3, 7))
    + " AND y IS NOT NULL AS used FROM logged WINDOW o AS (PARTITION BY asset_id ORDER BY date, realized_vol NULLS FIRST, "
    "price NULLS FIRST, vader_score NULLS FIRST, post_count NULLS FIRST, news_sentiment NULLS FIRST)) "
    "SELECT asset_id, count(*) AS n_rows, count(*) FILTER (WHERE used) AS n_design_rows, count(*) FILTER (WHERE used "
    "AND price IS NOT NULL AND vader_score IS NOT NULL AND post_count IS NOT NULL AND news_sentiment IS NOT NULL) AS n_complete_rows, "
    "count(*) FILTER (WHERE used AND price IS NULL) AS lost_price, count(*) FILTER (WHERE used AND vader_score IS NULL) AS lost_vader, "
    "count(*) FILTER (WHERE used AND news_sentiment IS NULL) AS lost_news FROM lagged GROUP BY asset_id"
)

CHRONOLOGICAL_SPLIT_SQL = (
    "SELECT asset_id, date, CAST(position AS INTEGER) AS position, "
    "CASE WHEN position < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM (" + _PANEL + ")"
)

EXPANDING_FOLDS_SQL = (
    "SELECT asset_id, CAST(fold AS INTEGER) AS fold, CAST(position AS INTEGER) AS position, date, "
    "CASE WHEN position < n - (5 - fold) * t THEN 'train' ELSE 'test' END AS role FROM ("
    "SELECT *, n // 6 AS t, unnest(range(5)) AS fold FROM (" + _PANEL + ")) "
    "WHERE t > 0 AND position < n - (4 - fold) * t"
)

ROLLING_WINDOWS_SQL = (
    "SELECT asset_id, CAST(w AS INTEGER) AS \"window\", CAST(position AS INTEGER) AS position, date, "
    "CASE WHEN w = position THEN 'test' ELSE 'train' END AS role FROM ("
    "SELECT *, unnest(range(position, position + 51)) AS w FROM (" + _PANEL + ")) "
    "WHERE w >= 50 AND w < n"
)


def _metrics(forecasts: str) -> str:
    m = ("count(*) AS n, sqrt(avg((realized_vol - forecast) ^ 2)) AS rmse, "
         "avg(abs(realized_vol - forecast)) AS mae, CASE WHEN var_pop(realized_vol) * count(*) > 0 "
         "THEN 1 - sum((realized_vol - forecast) ^ 2) / (var_pop(realized_vol) * count(*)) END AS r2")
    return ("SELECT asset_id, " + m + " FROM (" + forecasts + ") GROUP BY asset_id UNION ALL "
            "SELECT NULL AS asset_id, " + m + " FROM (" + forecasts + ")")


_PANEL_KNOWN = (
    "SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date, realized_vol NULLS FIRST, "
    "price NULLS FIRST, vader_score NULLS FIRST, post_count NULLS FIRST, news_sentiment NULLS FIRST) "
    "AS seq FROM (SELECT DISTINCT * FROM daily_panel) WHERE realized_vol IS NOT NULL"
)

PERSISTENCE_METRICS_SQL = _metrics(
    "SELECT * FROM (SELECT asset_id, realized_vol, lag(realized_vol) OVER (PARTITION BY asset_id "
    "ORDER BY seq) AS forecast FROM (" + _PANEL_KNOWN + ")) WHERE forecast IS NOT NULL"
)

LOG_MEAN_BASELINE_METRICS_SQL = _metrics(
    "SELECT asset_id, realized_vol, exp(m) - 1 AS forecast FROM (SELECT asset_id, realized_vol, "
    "avg(ln(1 + realized_vol)) OVER w AS m, count(*) OVER w AS c FROM (" + _PANEL_KNOWN + ") "
    "WINDOW w AS (PARTITION BY asset_id ORDER BY seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) "
    "WHERE c = 3"
)

SENTIMENT_VOLATILITY_CORRELATION_SQL = (
    "SELECT asset_id, count(*) FILTER (WHERE realized_vol IS NOT NULL AND vader_lag1 IS NOT NULL) "
    "AS n_vader, CASE WHEN count(*) FILTER (WHERE realized_vol IS NOT NULL AND vader_lag1 IS NOT NULL) >= 2 "
    "AND var_pop(CASE WHEN vader_lag1 IS NOT NULL THEN realized_vol END) > 0 "
    "AND var_pop(CASE WHEN realized_vol IS NOT NULL THEN vader_lag1 END) > 0 "
    "THEN corr(realized_vol, vader_lag1) END AS corr_vader, "
    "count(*) FILTER (WHERE realized_vol IS NOT NULL AND news_lag1 IS NOT NULL) AS n_news, "
    "CASE WHEN count(*) FILTER (WHERE realized_vol IS NOT NULL AND news_lag1 IS NOT NULL) >= 2 "
    "AND var_pop(CASE WHEN news_lag1 IS NOT NULL THEN realized_vol END) > 0 "
    "AND var_pop(CASE WHEN realized_vol IS NOT NULL THEN news_lag1 END) > 0 "
    "THEN corr(realized_vol, news_lag1) END AS corr_news FROM (SELECT asset_id, realized_vol, "
    "lag(vader_score) OVER o AS vader_lag1, lag(news_sentiment) OVER o AS news_lag1 FROM ("
    + _PANEL + ") WINDOW o AS (PARTITION BY asset_id ORDER BY position)) GROUP BY asset_id"
)


def _lead_lag_profile(max_lag: int) -> str:
    sources = {"comments": "vader_score", "news": "news_sentiment"}
    shifted = ", ".join(f"lag({col}, {k}) OVER o AS {src}_{k}" if k else f"{col} AS {src}_0"
                        for src, col in sources.items() for k in range(max_lag + 1))
    lagged = ("SELECT asset_id, realized_vol, " + shifted + " FROM (" + _PANEL
              + ") WINDOW o AS (PARTITION BY asset_id ORDER BY position)")
    parts = []
    for src in sources:
        for k in range(max_lag + 1):
            x = f"{src}_{k}"
            both = f"realized_vol IS NOT NULL AND {x} IS NOT NULL"
            parts.append(
                f"SELECT asset_id, '{src}' AS source, {k} AS lag, count(*) FILTER (WHERE {both}) AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
                f"AND var_pop(CASE WHEN {x} IS NOT NULL THEN realized_vol END) > 0 "
                f"AND var_pop(CASE WHEN realized_vol IS NOT NULL THEN {x} END) > 0 "
                f"THEN corr(realized_vol, {x}) END AS correlation FROM lagged GROUP BY asset_id")
    return "WITH lagged AS (" + lagged + ") " + " UNION ALL ".join(parts)


SENTIMENT_LEAD_LAG_PROFILE_SQL = _lead_lag_profile(7)

DAILY_PANEL_VALIDATION_SQL = (
    "SELECT asset_id, n_rows, n_days, n_rows - n_distinct AS repeated_rows, first_date, last_date, "
    "CAST(date_diff('day', first_date, last_date) + 1 - n_days AS BIGINT) AS missing_days, "
    "null_target, null_vader, null_news FROM (SELECT p.asset_id, count(*) AS n_rows, "
    "count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date, "
    "count(*) FILTER (WHERE realized_vol IS NULL) AS null_target, "
    "count(*) FILTER (WHERE vader_score IS NULL) AS null_vader, "
    "count(*) FILTER (WHERE news_sentiment IS NULL) AS null_news, any_value(d.n_distinct) AS n_distinct "
    "FROM daily_panel p JOIN (SELECT asset_id, count(*) AS n_distinct FROM (SELECT DISTINCT * "
    "FROM daily_panel) GROUP BY asset_id) d USING (asset_id) GROUP BY p.asset_id)"
)


def reference_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "vendor_bars": VENDOR_BARS_SQL,
        "price_cleaning_loss": PRICE_CLEANING_LOSS_SQL,
        "simple_volatility": SIMPLE_VOLATILITY_SQL,
        "log_volatility": LOG_VOLATILITY_SQL,
        "volatility_quantile_bounds": VOLATILITY_QUANTILE_BOUNDS_SQL,
        "train_only_winsorized_volatility": TRAIN_ONLY_WINSORIZED_VOLATILITY_SQL,
        "price_page_audit": PRICE_PAGE_AUDIT_SQL,
        "price_history": PRICE_HISTORY_SQL,
        "latest_bars": LATEST_BARS_SQL,
        "bar_volatility": BAR_VOLATILITY_SQL,
        "vendor_close_reconciliation": VENDOR_CLOSE_RECONCILIATION_SQL,
        "rolling_realized_volatility": ROLLING_REALIZED_VOLATILITY_SQL,
        "incremental_price_refresh": PRICE_HISTORY_SQL,
        "streaming_price_ingest": PRICE_HISTORY_SQL,
        "merge_comments": MERGE_COMMENTS_SQL,
        "comment_dedup_loss": COMMENT_DEDUP_LOSS_SQL,
        "comment_time_profile": COMMENT_TIME_PROFILE_SQL,
        "clean_comments_lexicon": CLEAN_COMMENTS_LEXICON_SQL,
        "comment_chunk_export": CLEAN_COMMENTS_LEXICON_SQL,
        "comment_cleaning_stats": COMMENT_CLEANING_STATS_SQL,
        "cleaning_summary": CLEANING_SUMMARY_SQL,
        "comment_cleaning_sample": COMMENT_CLEANING_SAMPLE_SQL,
        "comment_lexicon_scores": COMMENT_LEXICON_SCORES_SQL,
        "daily_social_sentiment": DAILY_SOCIAL_SENTIMENT_SQL,
        "forum_daily_activity": FORUM_DAILY_ACTIVITY_SQL,
        "forum_daily_sentiment": FORUM_DAILY_SENTIMENT_SQL,
        "news_model_input": NEWS_MODEL_INPUT_SQL,
        "article_sentiment_scores": ARTICLE_SENTIMENT_SCORES_SQL,
        "streaming_article_scores_upsert": ARTICLE_SENTIMENT_SCORES_SQL,
        "daily_news_sentiment": DAILY_NEWS_SENTIMENT_SQL,
        "headline_bullishness": HEADLINE_BULLISHNESS_SQL,
        "daily_headline_bullishness": DAILY_HEADLINE_BULLISHNESS_SQL,
        "news_coverage_profile": NEWS_COVERAGE_PROFILE_SQL,
        "article_cleaning_loss": ARTICLE_CLEANING_LOSS_SQL,
        "volatile_day_briefing": VOLATILE_DAY_BRIEFING_SQL,
        "design_matrix": DESIGN_MATRIX_SQL,
        "design_row_loss": DESIGN_ROW_LOSS_SQL,
        "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
        "expanding_folds": EXPANDING_FOLDS_SQL,
        "rolling_windows": ROLLING_WINDOWS_SQL,
        "persistence_metrics": PERSISTENCE_METRICS_SQL,
        "log_mean_baseline_metrics": LOG_MEAN_BASELINE_METRICS_SQL,
        "sentiment_volatility_correlation": SENTIMENT_VOLATILITY_CORRELATION_SQL,
        "daily_panel_validation": DAILY_PANEL_VALIDATION_SQL,
        "sentiment_lead_lag_profile": SENTIMENT_LEAD_LAG_PROFILE_SQL,
    }
