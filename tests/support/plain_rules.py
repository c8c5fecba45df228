"""Brute-force reference for the extraction rules: try every term at every offset of every sentence."""

import re
import unicodedata
from datetime import date
from decimal import Decimal
from typing import NamedTuple

START = r"(?<![^\W_])"
END = r"(?![^\W_])"
NO_LETTER = r"(?![^\W\d_])"
NUMBER_PATTERN = r"[0-9]+(?:[.,][0-9]+)?"
PROCEDURES = (
    "biopsia_percutanea_previa",
    "cirurgia_previa_lesoes_benignas",
    "mastoplastia_aditiva_previa",
    "mastoplastia_redutora_previa",
)
SUSPICIOUS_MORPHOLOGIES = "heterogeneamente_grosseiras amorfas finamente_pleomorficas lineares_finas ramificadas"


class Sentence(NamedTuple):
    posicao: int
    secao: str
    frase: str
    afirmado: str


class Match(NamedTuple):
    posicao: int
    inicio: int
    id_termo: int
    campo: str
    valor: str
    nivel: int
    termo: str


NO_MATCH = Match(*[None] * len(Match._fields))


def normalize_text(text):
    decomposed = unicodedata.normalize("NFD", text.lower())
    return " ".join(
        "".join(char for char in decomposed if not unicodedata.combining(char)).split()
    )


def best(matches, field):
    return min(
        (m for m in matches if m.campo == field),
        key=lambda m: m.nivel,
        default=NO_MATCH,
    )


def values(matches, field):
    return sorted({match.valor for match in matches if match.campo == field})


def search(pattern, sentences):
    return next(
        filter(None, (re.search(pattern, sentence.afirmado) for sentence in sentences)),
        None,
    )


def parse_number(text, factor=1):
    return float(Decimal(text.replace(",", ".")) * Decimal(factor))


def extract_first_number(pattern, sentences):
    match = search(pattern, sentences)
    return match and parse_number(match[1])


class ReferenceReport:
    def __init__(self, text, terms):
        self.blank = not (text or "").strip()
        self.sections = self._sections(text or "", terms)
        self.sentences = []
        for section, lines in self.sections:
            for segment in re.split(r"[.;!?](?= |$)", normalize_text("\n".join(lines))):
                if sentence := segment.strip():
                    affirmed = re.split(
                        f"{START}(?:sem|nao|nega|ausencia){END}", sentence
                    )[0]
                    position = len(self.sentences) + 1
                    self.sentences.append(
                        Sentence(position, section, sentence, affirmed.strip())
                    )
        self.matches = sorted(
            m for s in self.sentences for m in self._matches(s, terms)
        )

    @staticmethod
    def _sections(text, terms):
        headings = {}
        for term in sorted(terms, key=lambda row: row["id_termo"]):
            if term["campo"] == "secao":
                headings.setdefault(term["termo"], term["valor"])
        sections = [("livre", [])]
        for line in text.split("\n"):
            before, colon, after = line.partition(":")
            if colon and normalize_text(before) in headings:
                sections.append((headings[normalize_text(before)], [after]))
            else:
                sections[-1][1].append(line)
        return sections

    @staticmethod
    def _matches(sentence, terms):
        candidates = [
            Match(
                sentence.posicao,
                hit.start() + 1,
                *(term[name] for name in Match._fields[2:]),
            )
            for term in terms
            if sentence.secao in term["secoes"] and term["termo"] in sentence.afirmado
            for hit in re.finditer(
                f"{START}(?={re.escape(term['termo'])}{END})", sentence.afirmado
            )
        ]
        return [
            match
            for match in candidates
            if not any(
                other.campo == match.campo
                and len(other.termo) > len(match.termo)
                and other.inicio <= match.inicio
                and other.inicio + len(other.termo) >= match.inicio + len(match.termo)
                for other in candidates
            )
        ]

    def within(self, *sections):
        return [sentence for sentence in self.sentences if sentence.secao in sections]

    def first_with(self, field, value):
        """Return the first sentence matching `field` and `value` (as a list) and all of its matches."""
        positions = [
            m.posicao for m in self.matches if (m.campo, m.valor) == (field, value)
        ][:1]
        return (
            [self.sentences[position - 1] for position in positions],
            [match for match in self.matches if match.posicao in positions],
        )

    def personal(self):
        sentences = self.within("historia", "indicacao", "livre")
        pattern_template = START + "{}" + END + f" *:? *({NUMBER_PATTERN})"
        height = search(
            pattern_template.format("altura") + f" *(m|cm){NO_LETTER}", sentences
        )
        return {
            "peso": extract_first_number(
                pattern_template.format("peso") + f" *kg{NO_LETTER}", sentences
            ),
            "altura": height
            and parse_number(height[1], "0.01" if height[2] == "cm" else 1),
            "imc": extract_first_number(pattern_template.format("imc"), sentences),
            "circunferencia_cintura": extract_first_number(
                pattern_template.format("cintura") + f" *cm{NO_LETTER}", sentences
            ),
            "patologias": ", ".join(values(self.matches, "patologia")) or None,
        }

    def has_complaint(self):
        return bool(set(values(self.matches, "sintoma")) - {"paciente_assintomatica"})

    def setting(self):
        indication = [sentence.frase for sentence in self.within("indicacao")]
        setting_type = best(self.matches, "setting").valor or (
            "outro" if indication else None
        )
        if self.has_complaint():
            setting_type = "mamografia_diagnostica_mulher_sintomatica"
        return {
            "tipo": setting_type,
            "outro_especificar": indication[0] if setting_type == "outro" else None,
        }

    def prior_exam(self):
        record_types = values(self.matches, "exame_previo")
        positions = {
            match.posicao for match in self.matches if match.campo == "exame_previo"
        }
        sentences = [
            sentence for sentence in self.sentences if sentence.posicao in positions
        ]
        date_match = search(
            r"(?<![0-9])([0-9]{2})/([0-9]{2})/([0-9]{4})(?![0-9])", sentences
        )
        try:
            exam_date = (
                date_match
                and date(*map(int, reversed(date_match.groups()))).isoformat()
            )
        except ValueError:
            exam_date = None
        return {
            "disponivel": bool(record_types),
            "exame_data": exam_date,
            "imagens_disponiveis": "imagens" in record_types,
            "laudos_disponiveis": "laudos" in record_types
            and "imagens" not in record_types,
        }

    def risk_history(self):
        risks = values(self.matches, "risco")
        family_sentences, family_matches = self.first_with("risco", "familiar")
        age = search(r"(?<![0-9])([0-9]{1,3}) anos", family_sentences)
        assessment_sentences, _ = self.first_with("risco", "avaliacao")
        return {
            "terapia_reposicao_hormonal": "hormonal" in risks,
            "radioterapia_toracica": "radioterapia" in risks,
            "historia_familiar": "familiar" in risks,
            "quem": best(family_matches, "parente").valor,
            "idade": age and int(age[1]),
            "mutacoes": values(self.matches, "gene"),
            "outros_especificar": best(self.matches, "outro_gene").valor,
            "avaliacao_risco": (
                assessment_sentences[0].frase if assessment_sentences else None
            ),
        }

    def breast_history(self):
        matches_by_procedure = {
            name: self.first_with("procedimento_previo", name)[1] for name in PROCEDURES
        }
        return {
            name: {
                "realizada": bool(matches),
                "localizacao": best(matches, "local_previo").valor,
            }
            for name, matches in matches_by_procedure.items()
        }

    def symptoms(self):
        other_symptoms = [
            m.termo for m in self.matches if (m.campo, m.valor) == ("sintoma", "outro")
        ]
        return {
            "questao_diagnostica": values(self.matches, "sintoma"),
            "questao_diagnostica_outro": other_symptoms[0] if other_symptoms else None,
        }

    def technique(self):
        modality = best(self.matches, "modalidade")
        return {
            "lateralidade": best(self.matches, "lateralidade").valor,
            "tipo_mamografia": modality.valor,
            "outro_especificar": modality.termo if modality.valor == "outro" else None,
            "dose_radiacao_mgy": extract_first_number(
                f"({NUMBER_PATTERN}) ?mgy", self.within("tecnica", "livre")
            ),
        }

    def density(self):
        return {
            "classificacao_acr": best(self.matches, "acr").valor,
            "nivel": best(self.matches, "acr").nivel,
            "avaliacao_quantitativa": extract_first_number(
                f"({NUMBER_PATTERN}) ?%", self.within("composicao")
            ),
        }

    def birads(self):
        pattern = f"(?:bi-rads|bi rads|birads)(?: |®|:|categoria)*([0-6])[abc]?{END}"
        for sections in (["conclusao"], ["achados", "conduta", "livre"]):
            explicit = [
                digit
                for sentence in self.within(*sections)
                for digit in re.findall(pattern, sentence.frase)
            ]
            if explicit:
                return {"categoria_birads": max(explicit), "origem": "explicita"}
        inferred = best(self.matches, "birads").valor
        return {"categoria_birads": inferred, "origem": inferred and "inferida"}

    def management(self):
        category = self.birads()["categoria_birads"]

        def get_detail(field, *categories):
            return best(self.matches, field).valor if category in categories else None

        return {
            "categoria_birads": category,
            "recursos_adicionais": (
                values(self.matches, "recurso") if category == "0" else []
            ),
            "seguimento_meses": get_detail("seguimento", "1", "2"),
            "conduta": get_detail("conduta_3", "3"),
            "biopsia": get_detail("biopsia", "4", "5"),
            "confirmacao_histopatologica": get_detail("histologia", "6"),
        }

    def conclusion(self):
        lines = next(
            (lines for section, lines in self.sections if section == "conclusao"), []
        )
        return {"texto": "\n".join(lines).strip() or None}

    def confidence(self):
        def min_confidence(no_match_score, *fields):
            levels = (best(self.matches, field).nivel for field in fields)
            return min(
                {None: no_match_score, 1: 1.0, 2: 0.9, 3: 0.6}.get(level, 0.5)
                for level in levels
            )

        confidence_by_origin = {"explicita": 1.0, "inferida": 0.5, None: 0.3}
        history_fields = ("risco", "gene", "procedimento_previo", "sintoma")
        return {
            "dados_pessoais": min_confidence(1.0, "patologia"),
            "setting": 1.0 if self.has_complaint() else min_confidence(0.3, "setting"),
            "comparacao_exames_previos": min_confidence(1.0, "exame_previo"),
            "anamnese_contexto_clinico": min_confidence(1.0, *history_fields),
            "tecnica": min_confidence(0.3, "lateralidade", "modalidade"),
            "padrao_parenquimatoso": min_confidence(0.3, "acr"),
            "categorias_diagnosticas_conclusao_laudo": confidence_by_origin[
                self.birads()["origem"]
            ],
            "conclusoes_texto_livre": 1.0 if self.conclusion()["texto"] else 0.3,
        }

    def findings(self):
        mentions_by_position = {}
        for match in self.matches:
            if match.campo == "tipo_achado":
                mentions_by_position.setdefault(match.posicao, {}).setdefault(
                    match.valor, match
                )
        findings, calcified_sides = [], set()
        for position, mentions in mentions_by_position.items():
            passage = [self.sentences[position - 1]]
            for sentence in self.sentences[position:]:
                if (
                    sentence.posicao in mentions_by_position
                    or sentence.secao != passage[0].secao
                ):
                    break
                passage.append(sentence)
            matches = [
                m for m in self.matches if position <= m.posicao <= passage[-1].posicao
            ]
            for kind, match in mentions.items():
                finding_count = 1
                if kind == "alteracoes_associadas" and len(mentions) > 1:
                    finding_count = 0
                elif kind == "calcificacoes":
                    finding_count = int(
                        best(matches, "lado").valor not in calcified_sides
                    )
                    calcified_sides.add(best(matches, "lado").valor)
                elif kind == "massa":
                    previous_word = re.search(
                        r"([^\W_]+) $", passage[0].afirmado[: match.inicio - 1]
                    )
                    finding_count = {"dois": 2, "duas": 2, "tres": 3}.get(
                        previous_word and previous_word[1], 1
                    )
                for _ in range(finding_count):
                    findings.append(
                        ReferenceFinding(
                            self, len(findings) + 1, kind, passage, matches
                        )
                    )
        return findings


class ReferenceFinding:
    def __init__(self, report, ordinal, kind, passage, matches):
        self.report = report
        self.id = f"achado_{ordinal}"
        self.kind = kind
        self.passage, self.matches = passage, matches

    def value(self, field):
        return best(self.matches, field).valor

    def findings(self):
        return {
            "tipo_achado": self.kind,
            "frase_inicial": self.passage[0].posicao,
            "frase_final": self.passage[-1].posicao,
        }

    def location(self):
        hour = search(
            f"{START}(?:a|as) ([0-9]+) ?(?:horas|hora|h){NO_LETTER}", self.passage
        )
        distance = search(
            f"({NUMBER_PATTERN}) ?(mm|cm) (?:do mamilo|da papila)", self.passage
        )
        return {
            "lateralidade": self.value("lado"),
            "quadrante": self.value("quadrante"),
            "posicao_horaria": (
                int(hour[1]) if hour and 1 <= int(hour[1]) <= 12 else None
            ),
            "distancia_mamilo_mm": distance
            and parse_number(distance[1], 10 if distance[2] == "cm" else 1),
            "profundidade": self.value("profundidade"),
            "correspondencia_achado_clinico": self.value("correlacao"),
        }

    def mass(self):
        return {field: self.value(field) for field in ("forma", "margens", "densidade")}

    def calcifications(self):
        morphology = self.value("morfologia")
        morphology_type = (
            "morfologia_suspeita"
            if morphology in SUSPICIOUS_MORPHOLOGIES.split()
            else "tipicamente_benigna"
        )
        return {
            "morfologia_tipo": morphology and morphology_type,
            "morfologia_descricao": morphology,
            "padrao_distribuicao": self.value("distribuicao"),
        }

    def asymmetry(self):
        return {"tipo": self.value("assimetria")}

    def distortion(self):
        return {"tipo": self.value("distorcao")}

    def size(self):
        size_pattern = f"({NUMBER_PATTERN}(?: *x *{NUMBER_PATTERN})*) *(mm|cm){NO_LETTER}( do mamilo| da papila)?"
        diameters = [
            max(
                parse_number(number, 10 if unit == "cm" else 1)
                for number in re.findall(NUMBER_PATTERN, dimensions)
            )
            for sentence in self.passage
            for dimensions, unit, from_nipple in re.findall(
                size_pattern, sentence.afirmado
            )
            if not from_nipple
        ]
        comparable = self.value("evolucao") not in (None, "nao_comparavel")
        return {
            "maior_diametro_mm": diameters[0] if diameters else None,
            "comparavel": comparable,
            "data_exame_anterior": (
                self.report.prior_exam()["exame_data"] if comparable else None
            ),
            "evolucao": self.value("evolucao"),
        }

    def associated(self):
        return {"alteracoes_associadas": values(self.matches, "associada")}
