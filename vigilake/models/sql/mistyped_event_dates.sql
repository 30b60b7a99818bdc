-- Event dates whose year is a mistyped 2018.
SELECT unnest(['1018-01-21', '1018-03-02', '1118-07-02',
               '2019-07-29', '2019-08-28', '2108-09-26'])::DATE
