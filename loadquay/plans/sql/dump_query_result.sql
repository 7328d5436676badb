SELECT name, job FROM people
