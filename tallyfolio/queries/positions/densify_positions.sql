-- uses: dated_states
SELECT * EXCLUDE (traded_on) FROM dated_states
