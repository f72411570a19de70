"""Scoring configuration: month range, event weights, repository tiers and keyword taxonomy.

Everything the scoring jobs need to decide whether an event is about AI and how much it
is worth lives here, as plain frozen data.  The jobs compile it into built-in Spark
column expressions (see ``talentscope.functions.keywords``), so changing a keyword never
changes code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, fields, replace

# Inclusive range of archive shards (``yyyyMM``) that the scoring jobs read.
MONTH_START = "202101"
MONTH_END = "202603"

# Event type -> integer weight.  Types are compared exactly (case-sensitive); any other
# type, including a null one, weighs DEFAULT_WEIGHT.
EVENT_WEIGHTS: tuple[tuple[str, int], ...] = (
    ("ReleaseEvent", 30),
    ("PullRequestReviewEvent", 25),
    ("DeploymentEvent", 25),
    ("PullRequestEvent", 20),
    ("CheckRunEvent", 15),
    ("PushEvent", 10),
    ("WorkflowRunEvent", 10),
    ("MemberEvent", 10),
    ("IssuesEvent", 5),
    ("IssueCommentEvent", 4),
    ("ForkEvent", 2),
    ("WatchEvent", 1),
)
DEFAULT_WEIGHT = 1


@dataclass(frozen=True)
class Tier:
    name: str
    multiplier: float
    keywords: tuple[str, ...]


# Repository tiers in evaluation order: the first tier with a keyword contained in the
# lower-cased repository name decides the multiplier; tiers never stack.
TIERS: tuple[Tier, ...] = (
    Tier("ELITE", 5.0, (
        "grpo", "prm", "triton-lang", "sae-lens", "unsloth", "vllm", "sglang", "deepseek-r1",
        "transformer-lens", "nnsight", "logit-lens", "activation-patching",
        "sparse-autoencoder", "cuda-mode",
    )),
    Tier("AGENTIC", 3.5, (
        "langgraph", "pydantic-ai", "mcp-server", "model-context-protocol", "fastmcp", "mem0",
        "inngest", "crewai", "dspy", "dify", "langflow",
    )),
    Tier("BUILDER", 2.0, (
        "vercel-ai", "ai-sdk", "langchain", "llamaindex", "huggingface", "trl", "axolotl",
        "llama-factory", "ragas", "deepeval",
    )),
    Tier("VIBE", 1.5, (
        "cursor", "aider", "bolt-new", "clawbot", "openclaw", "ollama", "open-webui",
        "lm-studio", "lmstudio",
    )),
)
BASE_TIER = "BASE"
BASE_MULTIPLIER = 1.0

# Tier names from highest to lowest, BASE last; used wherever "the highest tier" is taken.
TIER_ORDER: tuple[str, ...] = tuple(t.name for t in TIERS) + (BASE_TIER,)


@dataclass(frozen=True)
class KeywordGroup:
    group_id: int
    name: str
    keywords: tuple[str, ...]


# Keyword taxonomy.  A repository is about AI when its lower-cased name contains any of
# these keywords as a plain substring (the dot in "llama.cpp" is literal).  Group 0 holds
# the standalone keyword; groups 1-17 are the technology groups.
TAXONOMY: tuple[KeywordGroup, ...] = (
    KeywordGroup(0, "Standalone", ("llama.cpp",)),
    KeywordGroup(1, "Hugging Face ecosystem", (
        "huggingface", "transformers", "diffusers", "peft", "accelerate", "safetensors",
        "datasets", "tokenizers", "hf-mirror",
    )),
    KeywordGroup(2, "Agentic and orchestration", (
        "dspy", "langgraph", "openclaw", "crewai", "pydantic-ai", "autogen", "memgpt",
        "browser-use", "langchain", "llamaindex", "haystack", "smolagents", "phidata", "agno",
        "taskweaver", "mem0", "inngest", "temporal-io", "agent-ops", "dify", "langflow",
        "open-operator", "self-operating-computer", "computer-use", "agent-protocol", "clawbot",
    )),
    KeywordGroup(3, "AI coding agents", (
        "aider", "continue-dev", "tabby", "opencodeinterpreter", "claude-code", "cursor",
        "windsurf", "coderabbit", "greptile", "bolt-new", "lovable", "v0-dev", "replit-ai",
        "idx-ai",
    )),
    KeywordGroup(4, "Interpretability and alignment", (
        "transformer-lens", "nnsight", "sae-lens", "sparse-autoencoder", "logit-lens",
        "activation-patching", "alignment-handbook", "dpo-trainer", "rlhf", "reward-model",
        "math-verify", "reasoning-trace", "deepseek-r1", "grpo", "verifiers", "prm",
    )),
    KeywordGroup(5, "Synthetic data", (
        "distilabel", "gretel", "mostly-ai", "ydata", "firecrawl", "data-juicer", "uniflow",
    )),
    KeywordGroup(6, "Foundation labs and models", (
        "deepseek", "mistral", "xai-org", "meta-llama", "google-gemini", "anthropic",
        "internlm", "01-ai", "cohere", "togethercomputer", "minicpm", "phi-4", "yi-34b",
    )),
    KeywordGroup(7, "Qwen and Zhipu", (
        "zai-org", "zhipu", "chatglm", "glm-5", "cogvlm", "codegeex", "qwen3", "qwen-vl",
        "qwen-mt",
    )),
    KeywordGroup(8, "Training and fine-tuning", (
        "unsloth", "axolotl", "llama-factory", "torchtune", "torchao", "trl", "qlora",
        "bitnet", "triton-lang", "modular-mojo", "max-engine", "cuda-mode",
    )),
    KeywordGroup(9, "Architecture and optimization", (
        "sglang", "vllm", "tensorrt-llm", "flash-attn", "bitblas", "autoawq", "mamba-ssm",
        "speculative-decoding", "gguf", "exl2", "mlx-lm", "litellm",
    )),
    KeywordGroup(10, "Evaluation and observability", (
        "ragas", "deepeval", "promptfoo", "langsmith", "truelens", "arize", "phoenix",
        "colpali", "lm-evaluation-harness", "lighteval", "inspect-ai", "evidently-ai", "wandb",
    )),
    KeywordGroup(11, "Red-teaming and security", (
        "garak", "pyrit", "mindgard", "dioptra", "jailbreak-eval", "llm-security",
    )),
    KeywordGroup(12, "Local LLM ecosystem", (
        "ollama", "open-webui", "ggerganov", "lm-studio", "lmstudio", "koboldcpp", "jan-ai",
    )),
    KeywordGroup(13, "MCP and tool protocol", (
        "model-context-protocol", "mcp-server", "fastmcp",
    )),
    KeywordGroup(14, "Advanced RAG", (
        "graphrag", "lightrag", "hipporag", "ragatouille", "colbert", "falkordb",
    )),
    KeywordGroup(15, "Vector stores", (
        "lancedb", "chromadb", "weaviate", "qdrant", "milvus", "pinecone", "pgvector", "faiss",
    )),
    KeywordGroup(16, "Multimodal and generative media", (
        "flux-ai", "stable-diffusion", "comfyui", "invokeai", "whisper", "kokoro", "mochi",
        "ltx-video", "f5-tts",
    )),
    KeywordGroup(17, "MLOps and deployment", (
        "replicate", "modal-labs", "groq-api", "bentoml", "vercel-ai", "ai-sdk",
    )),
)


@dataclass(frozen=True)
class ScoringConfig:
    """The knobs of one scoring run.  The defaults reproduce the standard scoring."""

    month_start: str = MONTH_START
    month_end: str = MONTH_END
    weights: tuple[tuple[str, int], ...] = EVENT_WEIGHTS
    default_weight: int = DEFAULT_WEIGHT
    tiers: tuple[Tier, ...] = TIERS
    base_tier: str = BASE_TIER
    base_multiplier: float = BASE_MULTIPLIER
    taxonomy: tuple[KeywordGroup, ...] = TAXONOMY

    def __post_init__(self):
        for month in (self.month_start, self.month_end):
            if len(month) != 6 or not "01" <= month[4:] <= "12" or not month.isdecimal():
                raise ValueError(f"months must be written yyyyMM: {month!r}")
        for kw in self.all_keywords():
            if not kw or kw != kw.lower():
                raise ValueError(f"keywords must be non-empty and lower case: {kw!r}")
        for tier in self.tiers:
            for kw in tier.keywords:
                if not kw or kw != kw.lower():
                    raise ValueError(f"tier keywords must be non-empty and lower case: {kw!r}")

    @classmethod
    def from_json(cls, text: str) -> ScoringConfig:
        """A configuration from a JSON object with any of the fields above; the others keep their defaults.

        ``weights`` is an object of event types, ``tiers`` and ``taxonomy`` are lists of objects.
        """
        given = json.loads(text)
        if unknown := set(given) - {f.name for f in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
        listed = lambda kind, rows: tuple(kind(**r | {"keywords": tuple(r["keywords"])}) for r in rows)
        read = {"weights": lambda w: tuple(w.items()), "tiers": lambda t: listed(Tier, t),
                "taxonomy": lambda t: listed(KeywordGroup, t)}
        return cls(**{k: read[k](v) if k in read else v for k, v in given.items()})

    def last_months(self, count: int, before: int = 0) -> tuple[str, str]:
        """First and last of the ``count`` months that end ``before`` months before the range does."""
        end = int(self.month_end[:4]) * 12 + int(self.month_end[4:]) - 1 - before
        first, last = (f"{m // 12:04d}{m % 12 + 1:02d}" for m in (end - count + 1, end))
        return first, last

    def changed(self, remove: tuple[str, ...] = (),
                add: tuple[tuple[str, int, str | None], ...] = ()) -> ScoringConfig:
        """This configuration with other filter keywords.

        Each of ``add`` is a keyword, its taxonomy group and the tier it also goes to, if any.
        Keywords in ``remove`` leave the filter but stay in their tiers.
        """
        groups = tuple(replace(g, keywords=tuple(k for k in g.keywords if k not in remove)
                               + tuple(k for k, group, _ in add if group == g.group_id)) for g in self.taxonomy)
        tiers = tuple(replace(t, keywords=t.keywords + tuple(k for k, _, tier in add if tier == t.name)) for t in self.tiers)
        return replace(self, taxonomy=groups, tiers=tiers)

    def all_keywords(self) -> tuple[str, ...]:
        """Every filter keyword once, in taxonomy order (group 0 first)."""
        seen: dict[str, None] = {}
        for group in self.taxonomy:
            for kw in group.keywords:
                seen.setdefault(kw, None)
        return tuple(seen)

    def keyword_groups(self) -> dict[str, int]:
        """Keyword -> id of the first group that lists it."""
        out: dict[str, int] = {}
        for group in self.taxonomy:
            for kw in group.keywords:
                out.setdefault(kw, group.group_id)
        return out

    def tier_keywords(self) -> frozenset[str]:
        return frozenset(kw for t in self.tiers for kw in t.keywords)

    def tier_order(self) -> tuple[str, ...]:
        return tuple(t.name for t in self.tiers) + (self.base_tier,)


DEFAULT_CONFIG = ScoringConfig()
