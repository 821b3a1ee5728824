WITH texts AS (
    SELECT DISTINCT request_id, case_id, document_type, string_split(try(decode(content)), chr(10)) AS all_lines
    FROM api_requests WHERE route = 'upload'
),
lines AS (
    SELECT * EXCLUDE (all_lines), unnest(all_lines) AS line, generate_subscripts(all_lines, 1)::INT AS line_number
    FROM texts
),
labelled AS (
    SELECT *, ' ' || chr(9) || chr(13) || chr(12) AS blanks, split_part(line, ':', 1) AS head,
        trim(head, blanks) AS label,
        sum(len(string_split(line, chr(12))) - 1) OVER (
            PARTITION BY request_id ORDER BY line_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS breaks
    FROM lines
)
SELECT request_id, line_number, case_id,
    if(document_type IN ('drivers_license', 'passport'), 'identity', 'form') AS processor,
    regexp_replace(lower(label), ' +', '_', 'g') AS field_name,
    nullif(trim(substring(line, length(head) + 2), blanks), '') AS value,
    (coalesce(breaks, 0) + len(string_split(head, chr(12))) - 1)::INT AS page_number
FROM labelled WHERE contains(line, ':') AND regexp_full_match(label, '[A-Za-z][A-Za-z0-9 ]*')
