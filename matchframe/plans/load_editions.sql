-- The editions table built from the edition sheet.
{load_steps}
SELECT * FROM editions
