-- Each finding's label and metric.
SELECT finding, label, metric FROM finding_rows
