-- The invoice table as stored.
SELECT * FROM invoice
