"""The matrix and replay file queries restated in DuckDB SQL, which the tests compare them with."""

from tapewatch.plans.common_sql import strict_json_sql, number

_SHAPES_CTE = r"""
delimiters AS (
    SELECT file_id, CASE WHEN bool_or(contains(line, ',')) THEN 'comma' ELSE 'whitespace' END AS delimiter
    FROM matrix_lines GROUP BY file_id),
split AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS line_index,
           CASE WHEN delimiter = 'comma' THEN string_split(line, ',')
                ELSE regexp_extract_all(line, '[^ \t]+') END AS cells
    FROM matrix_lines JOIN delimiters USING (file_id) WHERE regexp_matches(line, '[^\s\v]')),
sizes AS (
    SELECT file_id, delimiter, count(cells) AS line_count, min(len(cells)) AS fewest, max(len(cells)) AS width
    FROM delimiters LEFT JOIN split USING (file_id) GROUP BY ALL),
shapes AS (
    SELECT file_id, delimiter, line_count,
           CASE WHEN fewest <> width THEN 'ragged' WHEN line_count < 2 OR width < 2 THEN 'not_matrix'
                WHEN width < 40 THEN 'too_narrow' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN line_count IN (40, 144, 145, 149) AND width > line_count END AS transposed,
           CASE WHEN transposed THEN width WHEN NOT transposed THEN line_count END AS sample_count,
           CASE WHEN transposed THEN line_count WHEN NOT transposed THEN width END AS feature_count
    FROM sizes)"""

_CELL_VALUE = number("cell", r"[\s\v]")

_SAMPLES_CTE = f"""{_SHAPES_CTE},
grid AS (
    SELECT file_id, transposed, line_index, generate_subscripts(cells, 1) - 1 AS cell_index, unnest(cells) AS cell
    FROM split JOIN shapes USING (file_id) WHERE status = 'ok'),
samples AS (
    SELECT file_id, CASE WHEN transposed THEN cell_index ELSE line_index END AS sample_no,
           list({_CELL_VALUE} ORDER BY line_index, cell_index) AS features
    FROM grid GROUP BY ALL)"""

_SIDE_TEMPLATE = """[[printf('%.6f', features[i] * 1e3), printf('%.6f', features[i + 1] * 1e6)]
            FOR i IN range({first}, 41, 4) IF features[i] > 0 AND features[i + 1] > 0]"""

_CONVERTED_CTE = f"""{_SAMPLES_CTE},
converted AS (
    SELECT file_id, sample_no, 'depthUpdate' AS event_type, 1718800000000 + 100 * sample_no AS event_ms,
           {_SIDE_TEMPLATE.format(first=3)} AS bids, {_SIDE_TEMPLATE.format(first=1)} AS asks
    FROM samples WHERE len(bids) > 0 AND len(asks) > 0)"""

_REPLAYS_CTE = f"""
documents AS (
    SELECT file_id, {strict_json_sql("body")} AS document, document->'$[*]' AS elements
    FROM replay_files),
replays AS (
    SELECT file_id,
           CASE WHEN document IS NULL THEN 'bad_json'
                WHEN json_type(document) = 'ARRAY'
                     AND len([1 FOR x IN elements IF json_type(x) = 'OBJECT']) = len(elements) THEN 'ok'
                ELSE 'not_array' END AS status,
           CASE WHEN status = 'ok' THEN elements END AS accepted
    FROM documents)"""

MATRIX_SHAPES = f"WITH {_SHAPES_CTE} SELECT * FROM shapes"

ORIENTED_SAMPLES = f"WITH {_SAMPLES_CTE} SELECT * FROM samples"

CONVERTED_EVENTS = f"WITH {_CONVERTED_CTE} SELECT * FROM converted"

SLICE_QUOTES = f"""
WITH {_CONVERTED_CTE}
SELECT file_id, sample_no, event_ms,
       list_max([entry[1]::DECIMAL(20, 8) FOR entry IN bids]) AS best_bid,
       list_min([entry[1]::DECIMAL(20, 8) FOR entry IN asks]) AS best_ask,
       (best_ask - best_bid)::DECIMAL(20, 8) AS spread
FROM converted WHERE sample_no < 200"""

REPLAY_AUDIT = f"""
WITH {_REPLAYS_CTE},
counts AS (
    SELECT file_id, status, len(accepted) AS events,
           len([1 FOR x IN accepted IF json_type(x, '$.label') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                       AND try_cast(x->>'$.label' AS DOUBLE) = 1]) AS spoofing
    FROM replays)
SELECT file_id, status, events, events - spoofing AS normal, spoofing,
       CASE WHEN events = 0 THEN 0 ELSE round(100 * spoofing / events, 4) END AS spoofing_percent
FROM counts"""

IMPORTED_REPLAYS = f"""
WITH {_REPLAYS_CTE}
SELECT file_id, coalesce(files.body, '') AS body, coalesce(strlen(files.body), 0) AS size_bytes, status,
       len(accepted) AS events
FROM replay_files files JOIN replays USING (file_id)"""

NUMBERED_LINES = r"""
WITH files AS (
    SELECT file_id, regexp_split_to_array(string_agg(line || chr(10), '' ORDER BY line_no), '\r\n|\r|\n')[:-2] AS lines
    FROM matrix_lines GROUP BY file_id)
SELECT file_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM files"""

REPLAY_EVENTS = f"""
WITH {_REPLAYS_CTE},
elements AS (SELECT file_id, generate_subscripts(accepted, 1) - 1 AS event_no, unnest(accepted) AS x FROM replays)
SELECT file_id, event_no, x->>'$.e' AS event_type,
       CASE WHEN json_type(x, '$.E') IN ('BIGINT', 'UBIGINT') THEN try_cast(x->>'$.E' AS BIGINT) END AS event_ms,
       from_json(x->'$.b', '[["VARCHAR"]]') AS bids, from_json(x->'$.a', '[["VARCHAR"]]') AS asks,
       CASE WHEN json_type(x, '$.label') IN ('BIGINT', 'UBIGINT') THEN try_cast(x->>'$.label' AS INT) END AS label
FROM elements"""
