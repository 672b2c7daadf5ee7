SELECT business_id, business_name, unnest(string_split(categories, ';')) AS category, stars, review_count
FROM business_reviews
WHERE categories <> ''
