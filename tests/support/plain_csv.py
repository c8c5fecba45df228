"""Reference implementation of CSV export parsing, using the standard library `csv` module."""

import csv
import io
import re
from datetime import date

REQUIRED_COLUMNS = ("cd_atendimento", "ds_laudo_medico")


def _parse_integer(text):
    is_int64 = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def _parse_date(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


COLUMN_PARSERS = {
    "cd_atendimento": str,
    "ds_laudo_medico": str,
    "nm_procedimento": str,
    "cd_ocorrencia": _parse_integer,
    "cd_ordem": _parse_integer,
    "cd_procedimento": _parse_integer,
    "dt_procedimento_realizado": _parse_date,
}


def _extras(row):
    return sorted(
        f"{name}={value}"
        for name, value in row.items()
        if value and name not in COLUMN_PARSERS
    )


def read_export(content, with_extras=False):
    """Parse a CSV export and return (missing required columns, accepted records, rejected count)."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    text = content.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n")
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    columns = [name.lower() for name in header]
    if missing := [name for name in REQUIRED_COLUMNS if name not in columns]:
        return missing, [], 0
    well_formed_rows = [
        dict(zip(columns, values)) for values in records if len(values) == len(columns)
    ]
    accepted = [
        {
            name: parse(row[name]) if row.get(name) else None
            for name, parse in COLUMN_PARSERS.items()
        }
        | ({"extras": _extras(row)} if with_extras else {})
        for row in well_formed_rows
        if row["cd_atendimento"]
    ]
    return [], accepted, len(records) - len(accepted)


def read_accepted_records(files, with_extras=False):
    return [
        {"id_arquivo": file["id_arquivo"], **record}
        for file in files
        for record in read_export(file["conteudo"], with_extras)[1]
    ]
