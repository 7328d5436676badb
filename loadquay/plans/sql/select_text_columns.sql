SELECT concat(name, ',', job, ',', email) AS text_line FROM people
