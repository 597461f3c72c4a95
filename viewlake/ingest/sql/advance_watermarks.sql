-- Each cursor before and after the recorded run.
-- uses: fetched_marks, saved_cursors
SELECT feed, media_id, max(saved) AS previous, greatest(max(saved), max(mark)) AS watermark,
       max(mark) IS NOT NULL AND (max(saved) IS NULL OR max(saved) < max(mark)) AS advanced
FROM (SELECT feed, media_id, watermark AS saved FROM saved_cursors UNION ALL BY NAME SELECT * FROM fetched_marks)
GROUP BY feed, media_id
