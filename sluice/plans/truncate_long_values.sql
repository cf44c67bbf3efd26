-- Every document with its text cut to 8191 characters, and whether anything was cut.
SELECT doc_id, CASE WHEN length(text) > 8191 THEN substring(text, 1, 8191) ELSE text END AS text,
       coalesce(length(text) > 8191, false) AS was_cut
FROM documents
