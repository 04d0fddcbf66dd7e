-- The public columns of every users row.
SELECT id, name, email, image_url, created_at, updated_at FROM users
