-- Till lines, cut into cells that must add up to the whole line.
WITH cut AS (
    SELECT line_id, line_text,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS parts,
           [
               nullif(if(part[1] = '"', replace(part[2:-2], '""', '"'), part), '') FOR part IN parts
           ] AS cells
    FROM box_office_csv
    WHERE line_text <> '' AND NOT starts_with(line_text, 'transaction_id,')
),
checked AS (
    SELECT line_id,
           CASE WHEN len(parts) <> 10 OR array_to_string(parts, ',') <> line_text THEN 'bad_fields'
                WHEN cells[1] IS NULL THEN 'no_id'
                WHEN NOT regexp_full_match(cells[6], '-?\d{1,18}') THEN 'bad_quantity'
                WHEN NOT regexp_full_match(cells[7], '-?\d{1,16}(\.\d\d?)?') THEN 'bad_revenue'
                WHEN cells[8] IS DISTINCT FROM try_cast(cells[8] AS DATE)::TEXT
                    OR length(cells[8]) <> 10 THEN 'bad_date'
                ELSE 'ok' END AS status,
           if(status = 'ok', cells, NULL) AS sale
    FROM cut
)
SELECT line_id, status, sale[1] AS transaction_id, sale[2] AS fan_id, sale[3] AS game_id,
       sale[4] AS ticket_type, sale[5] AS seat_section, sale[6]::BIGINT AS quantity,
       sale[7]::DECIMAL(18, 2) AS ticket_revenue, sale[8]::DATE AS purchase_date,
       sale[9] AS purchase_channel, sale[10] AS campaign_id
FROM checked
