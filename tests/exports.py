"""Minimal test data for the six CSV exports. All people and records are synthetic."""

from datetime import date
from pathlib import Path

from wardhouse.sources.schemas import SOURCE_COLUMNS

RUN_DATE = date(2024, 12, 31)

EXPORTS = {
    "patients": [
        "P1,ada,quill,2006-12-31,F,Lowick,aa,01234,Self-Pay,o+,555-0101,A@post.example,2021-1-1,,Y,2021-01-01 09:00:00",
        "P1,ada,quill,2006-12-31,F,Hywick,aa,01234,Self-Pay,o+,555-0101,A@post.example,2022-1-1,,Y,2022-01-01 09:00:00",
        "P2, bo ,reed,unknown,m,Lowick,aa,01234,Public Aid,a-,555-0102,b@post.example,2021-02-01,,N,",
        ",no,key,1990-01-01,M,Lowick,aa,01234,Self-Pay,b+,555-0103,c@post.example,2021-03-01,,Y,",
    ],
    "doctors": [
        "D1,cy,vale,Eyes,Eye Clinic,md,2010-05-05,ten,120.505,Y,2021-01-01 08:00:00"
    ],
    "departments": ["E1,eye clinic,2,Annex,D1,2021-01-01"],
    "appointments": [
        'V1,P1,D1,EYE CLINIC,2023-04-05 10:30,OPD,h10,"Dry Eye, ""mild""", Completed ,30,N,2023-04-01 08:00:00',
        "V1,P1,D1,EYE CLINIC,2023-04-06,OPD,h10,Later Copy,Cancelled,99,N,2023-04-02 08:00:00",
        "V2,P2,D1,Eye Clinic,2023-02-30,IPD,h20,Iritis,completed,4.5,Y,2023-02-01 08:00:00",
        "V2 ,P2,D1,Eye Clinic,2023-11-01,IPD,h20,Iritis,Pending,15,Y,2023-02-01 08:00:00",
    ],
    "lab_results": [
        'L1,V1,P1,Eye Clinic,Tear Film,2023-4-5,"dry,\nsee note",text,normal, Y ,D1,2023-04-05 12:00:00',
        'L2,V1,P1,Eye Clinic,"Pressure,2023-04-05,12,mmHg,10-21,N,D1,2023-04-05 12:00:00',
        "L3,V1,P1,Eye Clinic,Pressure,2023-04-055,25,mmHg,10-21,y,D1,",
        "L3,V1,P1,Eye Clinic,Pressure,2023-04-05,25,mmHg,10-21,Y,D1,2023-04-05 12:00:00",
    ],
    "billing": [
        "B1,V1,P1,2023-04-07,OPD,Self-Pay,9,0,9,Overdue,Bank Card,2023-04-07 08:00:00",
        "B1,V1,P1,2023-04-07,OPD,Self-Pay,10,0,10,Paid,Bank Card,2023-04-07 08:00:00",
        "B2,V2,None,2023-11-02,IPD,Public Aid,-5,0,0,Paid,Bank Card,2023-11-02 08:00:00",
    ],
}


def write_exports(output_dir: Path) -> str:
    output_dir.mkdir()
    for table, lines in EXPORTS.items():
        (output_dir / f"{table}.csv").write_text(
            "\n".join([",".join(SOURCE_COLUMNS[table]), *lines, ""])
        )
    return str(output_dir)
