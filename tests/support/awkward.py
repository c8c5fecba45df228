"""Generate a small dataset of edge cases.

All reports, replies, reviews and files are synthetic, and many are deliberately corrupted. The data
is skewed: in each table that allows repeated visit IDs, one visit has about a third of the rows.
"""

import json
import random
import unicodedata
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from laudaria.sources.tables import SCHEMAS
from tests.support.compare import stored

CONFIG_TABLES = ("model_endpoints", "template_fields", "term_map")
SKEWED_VISIT_ID = "000000000042"
MODELS = (
    "modelo-grande",
    "modelo-grande",
    "modelo-rapido",
    "modelo-medio",
    "modelo-antigo",
)
MIDNIGHT = datetime(2025, 3, 14, tzinfo=UTC)

BLANKS = (None, "", " \t\r\n", "\N{NO-BREAK SPACE}\N{EM SPACE}")

FRAGMENTS = (
    "sem|não|nega|ausência de|semana|dois nódulos|duas massas|três nódulos|e|com|📞|(|)|-|:|$1|\\"
    "|peso: 70,5 kg|peso 80kgs|altura 165 cm|altura: 1,62m|altura 5 mm|IMC 27.1|cintura: 88 cm"
    "|aos 45 anos|aos 1045 anos|2,1 mGy|13,5 %|de 15/10/2023|de 31/02/2023|115/10/2023"
    "|às 3 h|às 13 horas|a 1 hora|às 2 hs|às 99999999999 h|a 4,5 cm do mamilo|a 35mm da papila"
    "|1,1 x 0,8 cm|7x12x9mm|5 x 4 cm do mamilo|3 mmhg|BI-RADS 4B|birads2|BI RADS®: categoria 0"
    "|BI-RADS 45|BI-RADS 7|heterogeneamente grosseiras heterogêneas|nódulo palpável na axila"
).split("|")

EDGE_CASE_VALUES = (
    None,
    True,
    False,
    0,
    1,
    4,
    13,
    -1,
    0.7,
    1.2,
    3.0,
    2.5,
    1e-7,
    "",
    "4B",
    "4D",
    "c",
    "true",
    "True",
    "0.9",
    "[]",
    'a "b", {c}\\',
    "ç📞",
    [],
    [None],
    ["x", 1],
    [{}],
    {},
    {"confianca": 0.6},
)

EDGE_CASE_REPLIES = (
    None,
    "",
    "sem dados",
    "} {",
    '{"a": 1',
    "{}",
    '{"a":1} x {"b":2}',
    '{"a":1},{"b":2}',
    '"a": {"b": 1}, "c": {"d": 2}',
    '{"a":1}], "b": [{"c":2}',
    '{"a":1}}',
    '{"a":1,}',
    "{'a':1}",
    '{"a":[1,]}',
    '{"a":"x\ny"}',
    '{"a":1 /* nota */}',
    '{"a":01}',
    '{"a":"\\q"}',
    "{a:1}",
    '{"a":{"b":1}',
    '{"cd_atendimento": 7.5, "x": {"cd_atendimento": "y"}}',
    '{"cd_atendimento":"a\\"b"}',
    '{"cd_atendimento":null}',
)

CSV_FILES = (
    "",
    "\n\n",
    "CD_ATENDIMENTO,DS_LAUDO_MEDICO",
    "CD_ATENDIMENTO;DS_LAUDO_MEDICO\nV1;texto\n",
    "DS_LAUDO_MEDICO,NM_PROCEDIMENTO\ntexto,MAMOGRAFIA\n",
    '\N{BYTE ORDER MARK}"ds_laudo_medico",Cd_Atendimento,NM_SETOR\r\n"a,\r\n\r\n""b"" \\",007,X\r\n'
    '\r\n"",V1,\r\n" \t",V2,Y\r\nsem id,,Z\r\nsem id,"",Z\r\ncurto,V3\r\nlongo,V3,1,2\r\n"""",V4,"W"',
    "CD_ATENDIMENTO,DS_LAUDO_MEDICO,CD_ORDEM,DT_PROCEDIMENTO_REALIZADO\n"
    "V5, ação ,12,2025-07-01\nV5, ação ,12,2025-07-01\n V6,x,1.0,2025-02-30\n \nV7,x, 3,2025-7-1\n"
    "V8,x,9223372036854775808,01/07/2025\nV9,x,-9223372036854775808,2025-07-01 10:00\n,,,\n",
)


def generate_report_text(rng, terms):
    """Generate a report from random headings, terms and fragments, varying case and Unicode form."""
    headings = [term for term in terms if term["campo"] == "secao"]
    findings_headings = [term for term in headings if term["valor"] == "achados"]
    preamble = {"termo": None, "valor": "livre"}
    parts = []
    for heading in [
        preamble,
        *rng.choices(headings + 3 * findings_headings, k=rng.randrange(8)),
    ]:
        section_terms = [
            term["termo"] for term in terms if heading["valor"] in term["secoes"]
        ]
        if heading["termo"]:
            parts += [
                rng.choice(["\n", "\r\n  ", "\n\n"]),
                heading["termo"],
                rng.choice([":", " : "]),
            ]
        for _ in range(rng.choice([0, 3, 12, 25])):
            parts.append(
                rng.choice(
                    section_terms if section_terms and rng.random() < 0.7 else FRAGMENTS
                )
            )
            parts.append(
                rng.choice([*"     \n\t", ", ", ". ", " ; ", "?! ", ".", "", BLANKS[3]])
            )
    text = "".join(parts).replace("cao", "ção").replace("nodulo", "nódulo")
    return unicodedata.normalize(
        rng.choice(["NFC", "NFD"]), rng.choice([str.upper, str])(text)
    )


def generate_valid_document(rng, fields, prefix=""):
    document = {}
    for field in rng.sample(fields, len(fields)) if rng.random() < 0.3 else fields:
        path, field_type = field["caminho"], field["tipo"]
        if not path.startswith(prefix) or "." in (key := path.removeprefix(prefix)):
            continue
        string_values = field["valores"] or [
            "dúvida",
            "Dúvida",
            'a "b", c',
            f"nota {rng.randrange(5000)}",
        ]
        if field["anulavel"] and rng.random() < 0.85:
            document[key] = None
        elif field_type == "object":
            document[key] = generate_valid_document(rng, fields, f"{path}.")
        elif field_type == "object_array":
            count = rng.choice([0, 0, 1, 2, 4])
            document[key] = [
                generate_valid_document(rng, fields, f"{path}[].") for _ in range(count)
            ]
        elif field_type == "string_array":
            document[key] = rng.choices(string_values, k=rng.choice([0, 0, 0, 2]))
        else:
            values_by_type = {
                "boolean": [True, False],
                "int": [1, 12],
                "float": [0.6, 0.7, 0.8, 1, 1.0],
            }
            document[key] = rng.choice(values_by_type.get(field_type, string_values))
    return document


def corrupt_document(rng, node):
    """Replace, remove or add one value at a random path in a document, in place."""
    keys = list(node) if isinstance(node, dict) else range(len(node))
    key = rng.choice(keys)
    if isinstance(node[key], dict | list) and node[key] and rng.random() < 0.85:
        corrupt_document(rng, node[key])
    elif rng.random() < 0.2:
        del node[key]
    else:
        add_unknown_key = isinstance(node, dict) and rng.random() < 0.2
        node[key.swapcase() if add_unknown_key else key] = json.loads(
            json.dumps(rng.choice(EDGE_CASE_VALUES))
        )


def generate_document_text(rng, fields):
    document = generate_valid_document(rng, fields)
    if rng.random() < 0.2:
        document["categorias_diagnosticas_conclusao_laudo"]["categoria_birads"] = (
            rng.choice([4, 5, "4A", "4C", "4a", 4.5, None, True])
        )
    for _ in range(rng.choice([0, 0, 1, 1, 6])):
        corrupt_document(rng, document)
    return json.dumps(
        document, ensure_ascii=rng.random() < 0.3, indent=rng.choice([None, None, 1])
    )


def generate_tables(config_dir, seed=1):
    rng = random.Random(seed)
    terms = stored(config_dir, "term_map")
    fields = sorted(
        stored(config_dir, "template_fields"), key=lambda field: field["posicao"]
    )
    texts = [*BLANKS, *(generate_report_text(rng, terms) for _ in range(300))]

    def random_visit_id():
        other_ids = ["42", "007", 'EXT-"[é]\\', *(f"V{index}" for index in range(70))]
        return SKEWED_VISIT_ID if rng.random() < 1 / 3 else rng.choice(other_ids)

    def random_timestamp(day_offsets):
        offset = timedelta(days=rng.choice(day_offsets), minutes=30 * rng.randrange(6))
        return MIDNIGHT + offset + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))

    def make_report():
        return {
            "cd_atendimento": random_visit_id(),
            "ds_laudo_medico": rng.choice(texts[:40]),
            "cd_procedimento": rng.choice([None, 1, 1, 2]),
            "dt_procedimento_realizado": rng.choice(
                [
                    None,
                    date(1901, 1, 1),
                    date(2099, 1, 1),
                    date(2025, 3, rng.randrange(1, 15)),
                ]
            ),
        }

    def make_result():
        succeeded = rng.random() < 0.85
        invalid_documents = [
            None,
            "",
            "[]",
            "{}",
            '[{"a":1}]',
            '"x"',
            '{"a":',
            '{"setting":{}} fim',
        ]
        text = (
            generate_document_text(rng, fields)
            if rng.random() < 0.92
            else rng.choice(invalid_documents)
        )
        return make_report() | {
            "dt_processamento": random_timestamp([-7, -6, 0, 0, 1, 9]),
            "processamento_sucesso": succeeded,
            "laudo_estruturado": text if succeeded or rng.random() < 0.2 else None,
            "modelo_llm": rng.choice([*MODELS, None]),
            "erro_processamento": (
                None if succeeded else rng.choice([None, "x", "x ", "Laudo vazio"])
            ),
            "tempo_processamento_s": rng.choice([None, 0.0, 0.25, 1.5]),
        }

    def make_call(call_id):
        reply_template = rng.choice(["{}", "```json\n{}\n```", "Segue 📞:\n{}\nFim."])
        reply = reply_template.format(generate_document_text(rng, fields))
        row = {
            "id_chamada": call_id,
            "cd_atendimento": random_visit_id(),
            "modelo": rng.choice(MODELS),
            "dt_chamada": random_timestamp([0]),
            "tempo_s": rng.choice([None, rng.random(), rng.random()]),
            "resposta": (
                reply
                if call_id >= 3 * len(EDGE_CASE_REPLIES)
                else EDGE_CASE_REPLIES[call_id // 3]
            ),
            "erro_tipo": rng.choice([None] * 6 + ["TimeoutError"]),
            "erro_mensagem": rng.choice([None, "tempo esgotado"]),
        }
        always_fails = (
            row["cd_atendimento"] == SKEWED_VISIT_ID and row["modelo"] == MODELS[0]
        )
        return row | {"erro_tipo": "OSError"} if always_fails else row

    def make_review(review_id):
        return {
            "id_revisao": review_id,
            "cd_atendimento": random_visit_id(),
            "cd_medico": rng.choice([None, 1, 2, 3]),
            "dt_revisao": random_timestamp([10, 10, 10, 70]),
            "birads_medico": rng.choice([None, *"0123456"]),
            "acr_medico": rng.choice([None, *"ABCD"]),
        }

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 8)

    return {
        "reports": add_duplicates(
            [
                make_report() | {"dt_recebimento": random_timestamp([0])}
                for _ in range(150)
            ]
        ),
        "report_backlog": [
            make_report() | {"cd_atendimento": f"B{index}", "ds_laudo_medico": text}
            for index, text in enumerate(texts)
        ],
        "report_files": [
            {
                "id_arquivo": file_id,
                "nm_arquivo": "a.csv",
                "conteudo": text,
                "dt_recebimento": MIDNIGHT,
            }
            for file_id, text in enumerate(CSV_FILES)
        ],
        "processed_reports": add_duplicates([make_result() for _ in range(400)]),
        "model_replies": add_duplicates([make_call(call_id) for call_id in range(300)]),
        "doctor_reviews": [make_review(review_id) for review_id in range(150)],
    }


def _write(output_dir, source_dir, rows_by_table):
    for name in SCHEMAS:
        rows = (
            stored(str(source_dir), name)
            if name in CONFIG_TABLES
            else rows_by_table.get(name, [])
        )
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_dataset(output_dir, source_dir, seed=1):
    """Write the edge-case tables, copying the template, vocabulary and endpoints from `source_dir`."""
    return _write(output_dir, source_dir, generate_tables(str(source_dir), seed))


def write_empty_dataset(output_dir, source_dir):
    """Like `write_edge_case_dataset`, but with no reports, calls or reviews."""
    return _write(output_dir, source_dir, {})
