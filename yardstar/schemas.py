"""Declared schemas of the company feeds and the integrity rules of the
operational model.

Every feed carries its operational columns plus ``empresa_id`` (the sending
company) and ``extraido_em`` (the extract that delivered the row). The first
column of each feed is its natural id.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()

COMPANY = "empresa_id"
EXTRACTED = "extraido_em"


def _feed(*fields: tuple[str, T.DataType]) -> T.StructType:
    cols = [T.StructField(name, dtype, True) for name, dtype in fields]
    cols.append(T.StructField(COMPANY, T.StringType(), True))
    cols.append(T.StructField(EXTRACTED, TS, True))
    return T.StructType(cols)


L, S, I, B, D = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType(), T.DateType()

FEEDS: dict[str, T.StructType] = {
    "clientes": _feed(
        ("cliente_id", L), ("nome_completo", S), ("cpf_cnpj", S), ("tipo_pessoa", S),
        ("email", S), ("telefone", S), ("endereco_cidade", S), ("endereco_estado", S),
        ("data_cadastro", TS)),
    "motoristas": _feed(
        ("motorista_id", L), ("cliente_id", L), ("nome_completo", S), ("cnh", S),
        ("cnh_categoria", S), ("cnh_validade", D)),
    "patios": _feed(
        ("patio_id", L), ("nome", S), ("endereco", S), ("criado_em", TS)),
    "vagas": _feed(
        ("vaga_id", L), ("patio_id", L), ("codigo", S), ("ocupada", B)),
    "grupos_veiculos": _feed(
        ("grupo_id", L), ("nome_grupo", S), ("descricao_grupo", S), ("tarifa_diaria_base", MONEY)),
    "veiculos": _feed(
        ("veiculo_id", L), ("placa", S), ("chassi", S), ("grupo_id", L), ("vaga_atual_id", L),
        ("marca", S), ("modelo", S), ("cor", S), ("ano_fabricacao", I), ("cambio", S),
        ("possui_ar_cond", B), ("situacao", S)),
    "reservas": _feed(
        ("reserva_id", L), ("cliente_id", L), ("grupo_id", L), ("patio_retirada_id", L),
        ("criado_em", TS), ("retirada_prevista", TS), ("devolucao_prevista", TS),
        ("situacao_reserva", S)),
    "locacoes": _feed(
        ("locacao_id", L), ("reserva_id", L), ("cliente_id", L), ("motorista_id", L),
        ("veiculo_id", L), ("patio_retirada_id", L), ("patio_devolucao_id", L),
        ("retirada_real", TS), ("devolucao_prevista", TS), ("devolucao_real", TS),
        ("valor_previsto", MONEY), ("valor_final", MONEY), ("protecoes_extras", S)),
    "cobrancas": _feed(
        ("cobranca_id", L), ("locacao_id", L), ("valor", MONEY), ("emitida_em", TS),
        ("vencimento", D), ("pago_em", D), ("status_pago", S)),
    "prontuarios_veiculos": _feed(
        ("prontuario_id", L), ("veiculo_id", L), ("data_evento", D), ("tipo_evento", S),
        ("detalhes", S), ("custo_evento", MONEY)),
    "fotos_veiculos": _feed(
        ("foto_id", L), ("veiculo_id", L), ("caminho_imagem", S), ("finalidade", S),
        ("enviado_em", TS)),
}

# Feeds that have no table in the operational extract of every company; they
# are staged from whatever the caller supplies.
EXTRA_FEEDS: dict[str, T.StructType] = {
    "acessorios": _feed(
        ("acessorio_id", L), ("nome_acessorio", S), ("descricao_acessorio", S)),
    "veiculos_acessorios": _feed(
        ("veiculo_id", L), ("acessorio_id", L)),
}

FEED_ORDER = list(FEEDS)


def key_of(table: str) -> str:
    """Natural id column (the first column) of a feed."""
    schema = FEEDS.get(table) or EXTRA_FEEDS[table]
    return schema.fields[0].name


def identity_of(table: str) -> list[str]:
    """Columns identifying an entity of a feed (with the company): the
    natural id, or both columns of the vehicle-accessory link."""
    if table == "veiculos_acessorios":
        return ["veiculo_id", "acessorio_id"]
    return [key_of(table)]


def columns_of(table: str) -> list[str]:
    schema = FEEDS.get(table) or EXTRA_FEEDS[table]
    return [f.name for f in schema.fields]


def attributes_of(table: str) -> list[str]:
    """Operational columns without the id and the extract bookkeeping."""
    return [c for c in columns_of(table)[1:] if c not in (COMPANY, EXTRACTED)]


# Columns the operational schema declares NOT NULL, per table.
REQUIRED: dict[str, list[str]] = {
    "clientes": ["nome_completo", "cpf_cnpj", "tipo_pessoa", "email", "telefone"],
    "motoristas": ["cliente_id", "nome_completo", "cnh", "cnh_categoria", "cnh_validade"],
    "patios": ["nome", "endereco"],
    "vagas": ["patio_id", "codigo"],
    "grupos_veiculos": ["nome_grupo", "tarifa_diaria_base"],
    "veiculos": ["placa", "chassi", "grupo_id", "marca", "modelo", "cor", "ano_fabricacao",
                 "cambio", "possui_ar_cond", "situacao"],
    "reservas": ["cliente_id", "grupo_id", "patio_retirada_id", "retirada_prevista",
                 "devolucao_prevista"],
    "locacoes": ["cliente_id", "motorista_id", "veiculo_id", "patio_retirada_id",
                 "retirada_real", "devolucao_prevista", "valor_previsto"],
    "cobrancas": ["locacao_id", "valor", "vencimento", "status_pago"],
    "prontuarios_veiculos": ["veiculo_id", "data_evento", "tipo_evento", "detalhes"],
    "fotos_veiculos": ["veiculo_id", "caminho_imagem"],
}

# Declared VARCHAR/CHAR lengths, in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "clientes": {"nome_completo": 255, "cpf_cnpj": 18, "tipo_pessoa": 1, "email": 100,
                 "telefone": 20, "endereco_cidade": 100, "endereco_estado": 50},
    "motoristas": {"nome_completo": 255, "cnh": 11, "cnh_categoria": 5},
    "patios": {"nome": 100, "endereco": 255},
    "vagas": {"codigo": 20},
    "grupos_veiculos": {"nome_grupo": 50},
    "veiculos": {"placa": 10, "chassi": 17, "marca": 50, "modelo": 50, "cor": 30,
                 "cambio": 20, "situacao": 20},
    "reservas": {"situacao_reserva": 20},
    "cobrancas": {"status_pago": 20},
    "prontuarios_veiculos": {"tipo_evento": 50},
    "fotos_veiculos": {"caminho_imagem": 255, "finalidade": 50},
}

# Allowed values of the CHECK-constrained category columns (composed spelling).
DOMAINS: dict[tuple[str, str], list[str]] = {
    ("clientes", "tipo_pessoa"): ["F", "J"],
    ("veiculos", "cambio"): ["Manual", "Automática"],
    ("veiculos", "situacao"): ["Disponível", "Alugado", "Manutenção"],
    ("reservas", "situacao_reserva"): ["Ativa", "Cancelada", "Concluída"],
    ("cobrancas", "status_pago"): ["Pendente", "Pago", "Atrasado"],
    ("prontuarios_veiculos", "tipo_evento"): ["Manutenção Preventiva", "Manutenção Corretiva",
                                              "Revisão", "Avaria"],
    ("fotos_veiculos", "finalidade"): ["Propaganda", "Entrega", "Devolução"],
}

# Foreign keys: (child table, child column, parent table). Class references
# resolve within the row's company; all others against any company's ids.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("motoristas", "cliente_id", "clientes"),
    ("reservas", "cliente_id", "clientes"),
    ("locacoes", "cliente_id", "clientes"),
    ("vagas", "patio_id", "patios"),
    ("reservas", "patio_retirada_id", "patios"),
    ("locacoes", "patio_retirada_id", "patios"),
    ("locacoes", "patio_devolucao_id", "patios"),
    ("veiculos", "vaga_atual_id", "vagas"),
    ("locacoes", "reserva_id", "reservas"),
    ("locacoes", "motorista_id", "motoristas"),
    ("locacoes", "veiculo_id", "veiculos"),
    ("prontuarios_veiculos", "veiculo_id", "veiculos"),
    ("fotos_veiculos", "veiculo_id", "veiculos"),
    ("cobrancas", "locacao_id", "locacoes"),
    ("veiculos", "grupo_id", "grupos_veiculos"),
    ("reservas", "grupo_id", "grupos_veiculos"),
]
PER_COMPANY_PARENTS = {"grupos_veiculos"}

# Primary and unique keys. Class rules hold within a company.
UNIQUE_RULES: dict[str, list[list[str]]] = {
    "clientes": [["cliente_id"], ["cpf_cnpj"], ["email"]],
    "motoristas": [["motorista_id"], ["cnh"]],
    "patios": [["patio_id"], ["nome"]],
    "vagas": [["vaga_id"], ["patio_id", "codigo"]],
    "grupos_veiculos": [["grupo_id"], ["nome_grupo"]],
    "veiculos": [["veiculo_id"], ["placa"], ["chassi"], ["vaga_atual_id"]],
    "reservas": [["reserva_id"]],
    "locacoes": [["locacao_id"], ["reserva_id"]],
    "cobrancas": [["cobranca_id"]],
    "prontuarios_veiculos": [["prontuario_id"]],
    "fotos_veiculos": [["foto_id"]],
}

# Start and end columns that must be strictly ordered.
TIME_ORDER_RULES: list[tuple[str, str, str]] = [
    ("reservas", "retirada_prevista", "devolucao_prevista"),
    ("locacoes", "retirada_real", "devolucao_prevista"),
    ("locacoes", "retirada_real", "devolucao_real"),
]

# Column defaults of the operational schema. "now" means the load's clock.
NOW = object()
DEFAULTS: dict[str, dict[str, object]] = {
    "clientes": {"data_cadastro": NOW},
    "patios": {"criado_em": NOW},
    "vagas": {"ocupada": False},
    "veiculos": {"situacao": "Disponível"},
    "reservas": {"criado_em": NOW, "situacao_reserva": "Ativa"},
    "cobrancas": {"emitida_em": NOW, "status_pago": "Pendente"},
    "fotos_veiculos": {"enviado_em": NOW},
}
