SELECT coalesce(author, 'None') AS author, count(*) AS n FROM forum_comments GROUP BY 1
