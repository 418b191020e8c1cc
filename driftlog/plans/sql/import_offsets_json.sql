-- Positions of valid JSON documents, the last duplicate partition winning.
WITH d AS (SELECT *, regexp_replace(doc, ',+$', '') AS trimmed FROM offset_docs),
jp AS (SELECT doc_id, UNNEST(regexp_extract_all(doc, '"([+-]?[0-9]+)"\s*:\s*(-?[0-9]+)', 1)) AS k,
              UNNEST(regexp_extract_all(doc, '"([+-]?[0-9]+)"\s*:\s*(-?[0-9]+)', 2)) AS v,
              UNNEST(range(len(regexp_extract_all(doc, '"([+-]?[0-9]+)"\s*:\s*(-?[0-9]+)', 1)))) AS i
       FROM d WHERE fmt = 'json'),
tp AS (SELECT doc_id, split_part(piece, ':', 1) AS k, split_part(piece, ':', 2) AS v, i
       FROM (SELECT doc_id, UNNEST(string_split(trimmed, ',')) AS piece,
                    UNNEST(range(len(string_split(trimmed, ',')))) AS i
             FROM d WHERE fmt = 'text' AND trimmed <> '')),
pairs AS (SELECT doc_id, TRY_CAST(k AS INTEGER) AS part_id, TRY_CAST(v AS BIGINT) AS offset_value, i
          FROM (SELECT * FROM jp UNION ALL SELECT * FROM tp)),
bad_pairs AS (SELECT DISTINCT doc_id FROM pairs WHERE part_id IS NULL OR offset_value IS NULL),
v AS (SELECT d.*, CASE
        WHEN fmt = 'json' THEN coalesce(regexp_full_match(doc,
             '\s*\{(?:\s*"[+-]?[0-9]+"\s*:\s*-?(?:0|[1-9][0-9]*)\s*(?:,\s*"[+-]?[0-9]+"\s*:\s*-?(?:0|[1-9][0-9]*)\s*)*|\s*)\}\s*'), false)
        WHEN fmt = 'text' THEN doc IS NULL OR (doc <> '' AND (trimmed = '' OR
             regexp_full_match(trimmed, '[+-]?[0-9]+:[+-]?[0-9]+(?:,[+-]?[0-9]+:[+-]?[0-9]+)*')))
        ELSE false END AND doc_id NOT IN (SELECT doc_id FROM bad_pairs) AS valid
      FROM d),
pos AS (SELECT doc_id, part_id, max_by(offset_value, i) AS offset_value FROM pairs GROUP BY doc_id, part_id)
SELECT v.doc_id, v.consumer, v.topic, pos.part_id, pos.offset_value
FROM v JOIN pos USING (doc_id) WHERE v.valid AND v.fmt = 'json'
