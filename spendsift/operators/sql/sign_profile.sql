-- uses: votes
SELECT * EXCLUDE (version) FROM votes
