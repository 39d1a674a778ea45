SELECT company_id, portfolio, company_note FROM notes
