-- One text per document. A null text is empty, and the greatest stands for rows that share an id.
SELECT doc_id, max(coalesce(text, '')) AS text
FROM documents
WHERE doc_id IS NOT NULL
GROUP BY doc_id
