-- The raw applications, with empty text as null.
SELECT nullif(COLUMNS(*), '') FROM loan_applications
