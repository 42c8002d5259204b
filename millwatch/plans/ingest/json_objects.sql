-- The rows of "records" with "body": the JSON object that their payload starts with, or null.
-- Where text follows the object, the pattern finds its end through three levels of nesting.
SELECT * EXCLUDE (text, head),
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON
            WHEN json_valid(head) THEN head::JSON END AS body
FROM (
    SELECT *, try(decode(value)) AS text,
           regexp_extract(
               text, replace('(?s)^\s*\{(?:X|\{(?:X|\{(?:X)*\})*\})*\}', 'X', '"(?:[^"\\]|\\.)*"|[^{}"]')
           ) AS head
    FROM records
)
