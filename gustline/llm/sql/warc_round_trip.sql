WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    -- Ten hexadecimal digits make eight base32 letters.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) & 31)
        ]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
