"""DuckDB SQL for the text feature queries."""

from pricewright.queries.inputs_sql import LISTINGS_CTE

_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
_FEATURE_COLUMNS = (
    "text_len",
    "num_words",
    "num_digits",
    "ipq",
    "weight_g",
    "volume_ml",
)

NUMERIC_FEATURE_CTES = rf"""{LISTINGS_CTE},
phrases AS (
    SELECT *,
           regexp_extract(lower(catalog_content), '([0-9]+(?:\.[0-9]+)?)[{_WHITESPACE_CHARS}]*(kg|g|oz)', ['n', 'unit']) AS w,
           regexp_extract(lower(catalog_content), '([0-9]+(?:\.[0-9]+)?)[{_WHITESPACE_CHARS}]*(ml|l|fl oz)', ['n', 'unit']) AS v
    FROM listings
),
amounts AS (
    SELECT *,
           try_cast(w.n AS DOUBLE) * CASE w.unit WHEN 'kg' THEN 1000 WHEN 'oz' THEN 28.3495 ELSE 1 END AS grams,
           try_cast(v.n AS DOUBLE) * CASE v.unit WHEN 'l' THEN 1000 WHEN 'fl oz' THEN 29.5735 ELSE 1 END AS ml
    FROM phrases
),
measured AS (
    SELECT split, line_no, sample_id,
           length(catalog_content) AS text_len,
           len(regexp_extract_all(catalog_content, '[^{_WHITESPACE_CHARS}]+')) AS num_words,
           len(regexp_extract_all(catalog_content, '[\p{{Nd}}⁰¹²³⁴-⁹₀-₉]')) AS num_digits,
           try_cast(regexp_extract(lower(catalog_content), '([0-9]+)[{_WHITESPACE_CHARS}]*(pcs|pack|x|unit)', 1) AS BIGINT) AS ipq,
           CASE WHEN isfinite(grams) THEN grams END AS weight_g,
           CASE WHEN isfinite(ml) THEN ml END AS volume_ml
    FROM amounts
)"""

NUMERIC_FEATURES = f"WITH {NUMERIC_FEATURE_CTES} SELECT * FROM measured"

PACK_FEATURES = f"""
WITH {NUMERIC_FEATURE_CTES}
SELECT line_no, sample_id,
       regexp_extract(catalog_content, '[^{_WHITESPACE_CHARS}]+') AS first_token,
       coalesce(try_cast(regexp_extract(catalog_content, '([0-9]+)[{_WHITESPACE_CHARS}]*((?i:pc)|pack)', 1) AS BIGINT), 1)
           AS piece_count,
       (piece_count > 1)::INTEGER AS multipack,
       ln(1 + coalesce(weight_g, 0)) AS log_weight,
       ln(1 + coalesce(volume_ml, 0)) AS log_volume
FROM catalog_train JOIN measured USING (line_no, sample_id)
WHERE split = 'train'
"""

_Z_SCORES = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}"
    for name in _FEATURE_COLUMNS
)
STANDARDIZE_NUMERIC_FEATURES = f"""
WITH {NUMERIC_FEATURE_CTES} SELECT line_no, sample_id, {_Z_SCORES} FROM measured WHERE split = 'train'
"""

ALIGN_NUMERIC_FEATURES = f"""
WITH {NUMERIC_FEATURE_CTES},
kept AS (
    SELECT * FROM measured WHERE split = 'train'
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY line_no) = 1
)
SELECT listings.split, listings.line_no, sample_id, kept.line_no IS NOT NULL AS found,
       {", ".join(f"coalesce({name}, 0) AS {name}" for name in _FEATURE_COLUMNS)}
FROM listings LEFT JOIN kept USING (sample_id)
"""


def _vocabulary_ctes(max_terms: int, token_filter: str = "true") -> str:
    return rf"""{LISTINGS_CTE},
token_lists AS (
    SELECT split, line_no, regexp_extract_all(lower(catalog_content), '[\p{{L}}\p{{N}}_]{{2,}}') AS list
    FROM (SELECT * REPLACE (replace(catalog_content, 'İ', 'i' || chr(775)) AS catalog_content) FROM listings)
),
tokens AS (
    SELECT split, line_no, token, lead(token) OVER (PARTITION BY split, line_no ORDER BY place) AS follower
    FROM (SELECT split, line_no, unnest(list) AS token, generate_subscripts(list, 1) AS place FROM token_lists)
    WHERE {token_filter}
),
counts AS (
    SELECT split, line_no, term, count(*) AS term_count
    FROM (SELECT split, line_no, unnest([token, token || ' ' || follower]) AS term FROM tokens)
    WHERE term IS NOT NULL
    GROUP BY ALL
),
leading_terms AS (
    SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_count
    FROM counts WHERE split = 'train' GROUP BY term ORDER BY total_count DESC, term LIMIT {max_terms}
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, total_count, doc_count,
           ln((1 + (SELECT count(*) FROM catalog_train)) / (1 + doc_count)) + 1 AS idf
    FROM leading_terms
)"""


_TFIDF_CTES = f"""{_vocabulary_ctes(50_000)},
weighted AS (
    SELECT *, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY split, line_no)) AS weight
    FROM counts LEFT JOIN vocabulary USING (term)
)"""

TEXT_VOCABULARY = f"WITH {_vocabulary_ctes(50_000)} SELECT * FROM vocabulary"

STOP_WORD_VOCABULARY = f"""
WITH {_vocabulary_ctes(5_000, "token NOT IN (SELECT word FROM stop_words)")} SELECT * FROM vocabulary
"""

TFIDF_WEIGHTS = f"""
WITH {_TFIDF_CTES}
SELECT line_no, term, term_count, weight FROM weighted WHERE split = 'train' AND idf IS NOT NULL
"""

TFIDF_TEST_WEIGHTS = f"""
WITH {_TFIDF_CTES}
SELECT line_no, sample_id,
       coalesce(list(term_index ORDER BY term_index) FILTER (idf IS NOT NULL), []) AS term_indices,
       coalesce(list(weight ORDER BY term_index) FILTER (idf IS NOT NULL), []) AS weights,
       coalesce(sum(term_count) FILTER (idf IS NULL), 0)::BIGINT AS n_unknown
FROM catalog_test LEFT JOIN (SELECT * FROM weighted WHERE split = 'test') USING (line_no)
GROUP BY line_no, sample_id
"""
