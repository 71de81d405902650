"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

IS_VALID_REVIEW = "score IN ('1', '2', '3', '4', '5') AND product_id IS NOT NULL AND review_time IS NOT NULL"
LABEL = (
    "CASE WHEN score IN ('1', '2') THEN 0 WHEN score = '3' THEN 1 ELSE 2 END::DOUBLE"
)
REVIEW_EPOCH_SECONDS = "CASE WHEN regexp_full_match(review_time, '[0-9]{1,10}') THEN review_time::BIGINT END"
REVIEW_TIMESTAMP = f"make_timestamp(({REVIEW_EPOCH_SECONDS}) * 1000000)"

CLASSES = "(VALUES (0, 'negatif'), (1, 'neutre'), (2, 'positif')) AS classes(class_no, sentiment)"
STOP_WORDS_SUBQUERY = "(SELECT lower(word) FROM stop_words)"
LATEST_FIRST = "seq_no DESC, sentiment_value NULLS LAST, predicted_sentiment NULLS LAST, short_text NULLS LAST"

_ASCII_SPACE = r"[\x09-\x0D ]"
_REMOVED_CHARS_PATTERN = r"[^a-z\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def cleaned(text: str) -> str:
    return f"regexp_replace(lower(coalesce({text}, '')), '{_REMOVED_CHARS_PATTERN}', '', 'g')"


def tokens(text: str) -> str:
    trimmed = f"regexp_replace({text}, '{_ASCII_SPACE}+$', '')"
    return f"""CASE WHEN {text} = '' THEN [''] WHEN {trimmed} = '' THEN []
                    ELSE regexp_split_to_array({trimmed}, '{_ASCII_SPACE}') END"""


def terms(text: str) -> str:
    return f"list_filter(regexp_split_to_array({text}, '{_ASCII_SPACE}'), lambda t: t <> '')"


def parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast({text} AS BIGINT) END"


def class_name(index: str) -> str:
    return f"CASE {index} WHEN 0 THEN 'negatif' WHEN 1 THEN 'neutre' WHEN 2 THEN 'positif' ELSE 'unknown' END"


def class_counts(class_col: str) -> str:
    class_names = ("positif", "neutre", "negatif")
    return ", ".join(
        f"count(*) FILTER ({class_col} = '{name}') AS {name}" for name in class_names
    )


def window_start(timestamp: str, seconds: int) -> str:
    return f"make_timestamp(floor(epoch({timestamp}) / {seconds})::BIGINT * {seconds} * 1000000)"


CORPUS = f"""
    SELECT review_id, {cleaned("review_text")} AS clean_text, {LABEL} AS label, product_id, review_time
    FROM reviews WHERE {IS_VALID_REVIEW}"""

DECODED_MESSAGES = """
    SELECT message_offset, sent_at, payload, object IS NOT NULL AS readable,
           object ->> 'id' AS message_id, object ->> 'order' AS message_order,
           object ->> 'score' AS score, object ->> 'summary' AS summary, object ->> 'text' AS message_text
    FROM (SELECT *, CASE WHEN try(json_type(try(decode(payload)))) = 'OBJECT'
                         THEN try(decode(payload)) END AS object
          FROM review_messages)"""

# CTEs that derive ``buckets(token, bucket_no)`` from a ``vocabulary(token)`` CTE. The bucket is
# the signed 32-bit MurmurHash3 (seed 42) of the token's UTF-8 bytes, modulo 10,000.
TOKEN_BUCKET_CTES = """
    token_bytes AS (
        SELECT token, strlen(token) AS n,
               list_transform(range(strlen(token)),
                   lambda i: ('0x' || substr(hex(encode(token)), 2 * i + 1, 2))::UTINYINT::HUGEINT) AS b
        FROM vocabulary),
    token_blocks AS (
        SELECT token, n, list_transform(
            list_transform(range(n // 4 + 1), lambda i:
                (coalesce(b[4 * i + 1], 0) + coalesce(b[4 * i + 2], 0) * 256
                 + coalesce(b[4 * i + 3], 0) * 65536 + coalesce(b[4 * i + 4], 0) * 16777216)
                * 3432918353 % 4294967296),
            lambda k: (((k << 15) | (k >> 17)) % 4294967296) * 461845907 % 4294967296) AS blocks
        FROM token_bytes),
    mixed AS (
        SELECT token, xor(xor(list_reduce(list_prepend(42::HUGEINT, blocks[1:n // 4]), lambda h, k:
            (((xor(h, k) << 13) | (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296), blocks[-1]), n) AS h0,
            xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1,
            xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2,
            xor(h2, h2 >> 16) AS h3
        FROM token_blocks),
    buckets AS (
        SELECT token, (((h3 - (h3 >> 31) * 4294967296) % 10000 + 10000) % 10000)::INTEGER AS bucket_no
        FROM mixed)"""

ALL_TEXTS = f"SELECT review_id, {cleaned('review_text')} AS clean_text FROM reviews"


def tokenize_documents(documents_sql: str) -> str:
    return f"""
        SELECT review_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS token_no, unnest(pieces) AS token
        FROM (SELECT review_id, {tokens("clean_text")} AS pieces FROM ({documents_sql}))"""


def hashed_token_ctes(documents_sql: str) -> str:
    """Return CTEs ending in ``hashed(review_id, token, bucket_no)``, with stop words removed."""
    return f"""
        kept AS (SELECT * FROM ({tokenize_documents(documents_sql)}) WHERE token NOT IN {STOP_WORDS_SUBQUERY}),
        vocabulary AS (SELECT DISTINCT token FROM kept),
        {TOKEN_BUCKET_CTES},
        hashed AS (SELECT review_id, token, bucket_no FROM kept JOIN buckets USING (token))"""


def compute_class_scores(documents_sql: str) -> str:
    """Return a query for ``review_id``, the exported model's logits ``t0`` to ``t2``, and their argmax ``class_no``."""

    def finite_or_zero(expr: str) -> str:
        return f"coalesce(CASE WHEN isfinite({expr}) THEN {expr} END, 0)"

    weights = [finite_or_zero(f"w_{name}") for name in ("negatif", "neutre", "positif")]
    logits = ", ".join(
        f"coalesce((SELECT {weight} FROM model_weights WHERE bucket_no = -1), 0)"
        f" + sum({finite_or_zero('idf')} * {weight}) AS t{class_index}"
        for class_index, weight in enumerate(weights)
    )
    return f"""
        WITH {hashed_token_ctes(documents_sql)}
        SELECT *, CASE greatest(t0, t1, t2) WHEN t0 THEN 0 WHEN t1 THEN 1 ELSE 2 END AS class_no
        FROM (SELECT review_id, {logits}
              FROM ({documents_sql}) LEFT JOIN hashed USING (review_id) LEFT JOIN model_weights USING (bucket_no)
              GROUP BY review_id)"""
