"""The analyses as DataFrame -> DataFrame functions.

``properties`` attributes facilities to owners; ``portfolio``, ``occupancy``,
``geography`` and ``tenants`` analyse the resulting properties table;
``financials`` works on filing facts, ``statements`` on workbook cells,
``series`` on economic series, ``summaries`` on facility records, ``listings``
on owners' property lists and ``deficiencies`` on inspection citations;
``quality`` holds the data contracts and the audit, ``publish`` the
write-audit-publish gate. Each ``*_sql`` module beside an analysis holds its
reference SQL, used by the tests.
"""
