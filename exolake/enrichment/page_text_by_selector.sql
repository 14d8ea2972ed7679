-- The headline of each article page.
-- uses: selected_texts
SELECT page_id, description
FROM pages LEFT JOIN selected_texts ON source = 'articles' AND id = page_id
