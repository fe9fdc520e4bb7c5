"""A hand-written posting file and the tables and reports it must give.

The postings, names and URLs below are made up for the tests.
"""

LINES = [
    '{"id":"P1","company":"Acme Ltd.","city":"Dublin","sector":"IT","title":"Engineer","benefits":["car","gym"],"adverts":{"id":"A1","activeDays":30,"applyUrl":"https://jobs.example/1","publicationDateTime":"1600000000","status":"Active"},"applicants":[{"age":18,"applicationDate":"1600086400","firstName":"F1","lastName":"L1","skills":["sql",null,"etl"]},{"age":25,"applicationDate":"n/a","firstName":"F2","lastName":"L2","skills":[]}]}',
    '{"id":"P2","company":"ACME LTD","city":"Dublin","sector":"IT","title":"Analyst","benefits":[],"adverts":{"id":"A2","publicationDateTime":"1600000000"},"applicants":[]}',
    '{"id":"P3","adverts":{"id":"A3","publicationDateTime":"946684800"},"applicants":[null]}',
    '{"id":"P4","company":"Beta","city":"Cork","sector":"Retail","title":"Clerk","adverts":{"id":"A4","publicationDateTime":"946684799"},"applicants":[{"age":40,"applicationDate":"1600000000"}]}',
    '{"id":"P5","company":"Beta","city":"Cork","sector":"Retail","title":"Clerk","applicants":[{"age":41,"applicationDate":"1600000000"}]}',
    '{"id":"P6","company":"Beta","city":"Cork","sector":"Retail","title":"Driver","adverts":{"id":"A6","publicationDateTime":"1924992000","status":"Active"},"applicants":[{"age":9,"applicationDate":"1925078400"},{"age":100,"applicationDate":"1924992000"}]}',
    '{"id":"P7","company":"Beta","city":"Cork","sector":"Retail","title":"Driver","adverts":{"id":"A6","publicationDateTime":"1924992000","status":"Inactive"}}',
    '{broken',
]

# (firmidcrc32, city, company, sector)
DT_COMPANY = {
    ("2505586987", "Dublin", "ACME LTD", "IT"),
    ("2505586987", "Dublin", "Acme Ltd.", "IT"),
    ("2370299967", "Cork", "Beta", "Retail"),
    ("723683126", "no_data", "no_data", "no_data"),
}

# (dateadvertid, publicationdatetime, id, activedays, applyurl, status, benefits, title)
DT_ADVERT = {
    (7562, "1600000000", "A1", "30", "https://jobs.example/1", "Active", "car|gym", "Engineer"),
    (7562, "1600000000", "A2", None, "no_data", "no_data", "", "Analyst"),
    (1, "946684800", "A3", None, "no_data", "no_data", "no_data", "no_data"),
    (11324, "1924992000", "A6", None, "no_data", "Active", "no_data", "Driver"),
    (11324, "1924992000", "A6", None, "no_data", "Inactive", "no_data", "Driver"),
}

# (company, advert id, advert status, dateid, applicationdate, age, postingid, first, last, skills)
FT_APPLICANTS = sorted([
    ("ACME LTD", "A1", "Active", 0, "n/a", 25, "P1", "F2", "L2", ""),
    ("ACME LTD", "A1", "Active", 7563, "1600086400", 18, "P1", "F1", "L1", "sql|etl"),
    ("Acme Ltd.", "A1", "Active", 0, "n/a", 25, "P1", "F2", "L2", ""),
    ("Acme Ltd.", "A1", "Active", 7563, "1600086400", 18, "P1", "F1", "L1", "sql|etl"),
    ("Beta", "A6", "Active", 0, "1925078400", 9, "P6", "no_data", "no_data", "no_data"),
    ("Beta", "A6", "Active", 11324, "1924992000", 100, "P6", "no_data", "no_data", "no_data"),
    ("Beta", "A6", "Inactive", 0, "1925078400", 9, "P6", "no_data", "no_data", "no_data"),
    ("Beta", "A6", "Inactive", 11324, "1924992000", 100, "P6", "no_data", "no_data", "no_data"),
    ("no_data", "A3", "no_data", 0, "no_data", 0, "P3", "no_data", "no_data", "no_data"),
])

REPORTS = {
    "vw_report_1": {("ACME LTD", 2, 1), ("Acme Ltd.", 2, 1), ("Beta", 4, 2), ("no_data", 1, 1)},
    "vw_report_2": {("2020", "09", "14", 2), ("2031", "01", "01", 2)},
    "vw_report_3": {("IT", 4), ("Retail", 4), ("no_data", 1)},
    "vw_report_4": {("0 - 09", 2), ("18 - 19", 2), ("20 - 29", 2), ("100 - 109", 2)},
    "vw_report_5": {("Driver", 4), ("Engineer", 4), ("no_data", 1)},
    "vw_report_6": {("ACME LTD", "2020", "09", "13", 1), ("Acme Ltd.", "2020", "09", "13", 1),
                    ("Beta", "2031", "01", "01", 2), ("no_data", "2000", "01", "01", 1)},
}
