-- Number of item and branch pairs answering the popular request.
SELECT CAST(count(*) AS BIGINT) AS num_results FROM ({flagship_pairs})
