-- The lines of the weekly files.
WITH files AS (FROM week_files),
layout AS (
    SELECT
        [
            'ProductKey', 'CatEdition', 'SpringSummer', 'WeeksOut', 'Status', 'SalePriceIncVAT',
            'ForecastPerWeek', 'ActualsPerWeek', 'DiscontinuedTF'
        ] AS names,
        ['integer', 'integer', 'flag', 'integer', 'text', 'decimal', 'decimal', 'decimal', 'flag']
            AS kinds
)
SELECT * FROM $csv_verdicts
