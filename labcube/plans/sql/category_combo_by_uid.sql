-- The categorycombo row with uid K0PhCjTYCc1.
SELECT * FROM categorycombo WHERE uid = 'K0PhCjTYCc1'
