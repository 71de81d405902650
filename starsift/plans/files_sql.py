"""SQL equivalents of the plans in ``plans.files``."""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_PATTERN = "^" + ",".join([_FIELD_PATTERN] * 10) + "$"
_FIELD_POSITIONS = {
    "raw_id": 1,
    "product_id": 2,
    "profile_name": 4,
    "score": 7,
    "review_time": 8,
    "review_text": 10,
}
_FIELD_EXPRESSIONS = ", ".join(
    f"""CASE WHEN status = 'ok' THEN nullif(CASE WHEN starts_with(fields.f{position}, '"')
            THEN replace(fields.f{position}[2:-2], '""', '"') ELSE fields.f{position} END, '') END AS {name}"""
    for name, position in _FIELD_POSITIONS.items()
)

CSV_ROUND_TRIP = """
    SELECT review_id, nullif(product_id, '') AS product_id, nullif(profile_name, '') AS profile_name,
           nullif(score, '') AS score, nullif(review_time, '') AS review_time,
           nullif(review_text, '') AS review_text
    FROM reviews"""

INGEST_REVIEW_CSV = f"""
    SELECT line_id, status, {_FIELD_EXPRESSIONS}
    FROM (SELECT line_id,
                 CASE WHEN csv_line = '' THEN 'blank'
                      WHEN starts_with(csv_line, 'Id,ProductId,') THEN 'header'
                      WHEN regexp_full_match(csv_line, '{_RECORD_PATTERN}') THEN 'ok' ELSE 'malformed' END AS status,
                 regexp_extract(csv_line, '{_RECORD_PATTERN}', {[f"f{position}" for position in range(1, 11)]}) AS fields
          FROM review_lines)"""

MERGE_REVIEW_DELIVERY = f"""
    WITH winners AS (
        SELECT raw_id::BIGINT AS review_id, product_id, score, review_time, review_text
        FROM ({INGEST_REVIEW_CSV})
        WHERE regexp_full_match(raw_id, '[0-9]{{1,18}}')
        QUALIFY row_number() OVER (PARTITION BY try_cast(raw_id AS BIGINT) ORDER BY line_id DESC) = 1)
    SELECT review_id,
           CASE WHEN review_id IN (SELECT review_id FROM reviews) THEN 'updated' ELSE 'inserted' END AS origin,
           product_id, score, review_time, review_text
    FROM winners
    UNION ALL
    SELECT review_id, 'kept', product_id, score, review_time, review_text
    FROM reviews ANTI JOIN winners USING (review_id)"""

SPLIT_CSV_SCAN = CSV_ROUND_TRIP
