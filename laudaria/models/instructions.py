"""Generate the prompt from the template, so the requested schema matches the validated one."""

import json

from laudaria.models.requests import Endpoint
from laudaria.template import Field, Template

_BASE_INSTRUCTIONS = """\
Converta o relatório de mamografia abaixo num objeto JSON com a forma deste esqueleto.
No esqueleto, "a|b" lista as opções de um campo e "tipo[x-y]" limita um número.

{skeleton}

- Traga todas as chaves do esqueleto e nenhuma outra.
- Escolha a opção que corresponde às palavras do relatório, ainda que ele use um sinônimo.
- O que o relatório nega ou não diz fica null, false ou [].
- Liste cada lesão à parte; as calcificações de uma mesma mama formam um só achado.
- Preencha só os detalhes do tipo de cada achado e da categoria atribuída.
- "confianca" vai de 1 (dito com todas as letras) a 0 (palpite). Abaixo de 1, diga o motivo em
  "anotacoes_llm"."""


def build_instructions(template: Template) -> str:
    """Build extraction instructions that embed the template in `Template.from_notation` format."""
    skeleton = json.dumps(to_template_notation(template), ensure_ascii=False)
    return _BASE_INSTRUCTIONS.format(skeleton=skeleton)


def build_default_endpoint(model_name: str, template: Template) -> Endpoint:
    """Build a default endpoint for a model that is not listed in an endpoint table."""
    return Endpoint(
        modelo=model_name,
        sistema="Você converte relatórios de mamografia em JSON.",
        instrucoes=build_instructions(template),
        cabecalho="RELATÓRIO:",
        lembrete="Escreva somente o objeto JSON:",
    )


def to_template_notation(template: Template, parent_path: str = "") -> dict:
    """Convert the template to a sample document whose values describe the field types."""

    def describe_field(field: Field) -> str | list | dict:
        if not field.is_leaf:
            children = to_template_notation(template, field.caminho)
            return children if field.tipo == "object" else [children]
        choices = "|".join(field.allowed or ())
        if field.tipo == "string_array":
            return [f"enum: {choices}"] if choices else []
        has_bounds = field.minimo is not None and field.maximo is not None
        type_spec = (
            f"{field.tipo}[{field.minimo:g}-{field.maximo:g}]"
            if has_bounds
            else field.tipo
        )
        return (choices or type_spec) + ("|null" if field.anulavel else "")

    return {
        field.key: describe_field(field) for field in template.children(parent_path)
    }
